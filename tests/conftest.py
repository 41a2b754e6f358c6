import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import Row, SparkSession

from platterwatch import build_session
from platterwatch.jobs import discover_jobs
from tests import hostile_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session with one task retry and a DST time zone. Results must not depend on the time zone."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "hostile", "empty"])
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """A data directory, parametrized over sample tables, small edge-case tables and empty tables."""
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.01")
    output_dir = tmp_path_factory.mktemp(request.param)
    hostile_tables.write(output_dir, empty=request.param == "empty")
    return str(output_dir)


@pytest.fixture(scope="session")
def result_of(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[Callable[[str], list[Row]]]:
    """A function that returns the named job's output rows for the data directory.

    These small jobs leave most cores idle, so large test runs submit them all to a thread pool up front.
    """
    jobs = discover_jobs()

    def run_job(name: str) -> list[Row]:
        return jobs[name](spark.newSession(), data_dir).collect()

    pool = ThreadPoolExecutor(max_workers=4)
    futures = (
        {name: pool.submit(run_job, name) for name in jobs}
        if len(request.session.items) > len(jobs)
        else {}
    )
    yield lambda name: futures[name].result() if name in futures else run_job(name)
    pool.shutdown(cancel_futures=True)
