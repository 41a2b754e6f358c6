"""End-to-end CLI tests, from loading raw files to querying the store."""

import pandas as pd

from platterwatch.__main__ import main
from platterwatch.jobs import discover_jobs
from tests.support import write_files


def test_load_and_query(spark, tmp_path, capsys):
    contents = {
        "a.csv": "date,serial_number,model,capacity_bytes,failure\nd,1,M,1,1",
        "b.csv": "colour\nred",
    }
    root = str(write_files(tmp_path / "in", contents))
    store = str(tmp_path / "store")
    assert main(["load", "--strict", store, root]) == 1
    assert "in/b.csv: column 'colour'" in capsys.readouterr().err
    assert (
        main(
            [
                "sql",
                store,
                "SELECT * FROM failure_rates",
                "--output",
                str(tmp_path / "rates"),
            ]
        )
        == 0
    )
    assert pd.read_parquet(tmp_path / "rates").to_numpy().tolist() == [
        ["M", 1, 1, 36500.0]
    ]


def test_run_job(spark, sample_data, capsys):
    assert main(["run", "failure_rates", str(sample_data / "sf0.001")]) == 0
    assert "annual_failure_rate" in capsys.readouterr().out


def test_lists_every_job_with_one_line_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)
