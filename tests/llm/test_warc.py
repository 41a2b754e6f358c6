"""Tests for reading and writing WARC archives. All pages and corrupt archives here are synthetic."""

import gzip
import hashlib
import json
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from platterwatch.llm import queries, warc
from tests.support import assert_same_rows, run_sql, write_files

RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: one\r\n two\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 15\r\n\r\n\xff\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3000000\r\n\r\n"
    + b"abc" * 10**6
    + b"\r\n\r\n",
]


def pages(spark, *rows):
    df = spark.createDataFrame(list(rows), "page_id long, url string, html string")
    return df.selectExpr("*", "1 AS payload", "1 AS digest", "1 AS original")


def make_paths_df(spark, *paths):
    return spark.createDataFrame(
        [(path and str(path),) for path in paths], "path string"
    )


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    raw_archive = b"".join(RECORDS)
    archives = {
        "a/x.warc.gz": gzip.compress(raw_archive),
        "b/x.warc.gz": gzip.compress(raw_archive[:99])
        + gzip.compress(raw_archive[99:]),
        "x.warc": raw_archive,
    }
    write_files(tmp_path, archives | {"empty.warc.gz": b""})
    paths_df = make_paths_df(
        spark,
        None,
        tmp_path / "x.warc",
        *(tmp_path / name for name in [*archives, "empty.warc.gz"]),
    )
    normalised_df = warc.normalise_archives(paths_df, tmp_path / "out [1]")
    assert sorted(row.n_records for row in normalised_df.collect()) == [0, 3, 3, 3]
    for row in normalised_df.filter("n_records > 0").collect():
        content, index = Path(row.path).read_bytes(), map(
            json.loads, Path(row.path + warc.INDEX_SUFFIX).read_text().splitlines()
        )
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == RECORDS
        assert gzip.decompress(content) == raw_archive
    records_df = warc.read_records(
        warc.read_index(normalised_df).filter("length < 200")
    ).select("payload", col("fields")["x-note"])
    assert_same_rows(
        records_df, [(b"", "one two"), (b"\xff\r\n\r\nWARC/1.0\r\n", None)] * 3
    )


@pytest.mark.parametrize(
    "content",
    [gzip.compress(RECORDS[1])[:-9], gzip.compress(RECORDS[1][:-9]), b"no archive"],
)
def test_corrupt_archive_raises_with_file_name_and_writes_no_output(
    spark, tmp_path, content
):
    write_files(tmp_path, {"bad.warc.gz": content})
    with pytest.raises(Exception, match="bad.warc.gz is no sound WARC archive"):
        warc.normalise_archives(
            make_paths_df(spark, tmp_path / "bad.warc.gz"), tmp_path / "out"
        )
    assert not list(tmp_path.glob("out/*.gz*"))


def test_large_duplicate_payloads_become_revisit_records_of_max_page_id(
    spark, tmp_path, no_broadcasts
):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>word</p>" * 300_000
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: forged", large_html, 9),
        (None, None, large_html, 9),
        *[(9, "http://a.example/é", large_html, None)] * 2,
        *((page_id, "", small_html, None) for page_id in (2, 3)),
        *((page_id, None, None, None) for page_id in (4, 5)),
        *[(None, None, huge_html, None)] * 2,
    ]
    pages(spark, *(row[:3] for row in rows)).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, _, html, original_id in rows
    ]
    assert_same_rows(
        queries.archived_pages(spark, tmp_path),
        [
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                "revisit" if original_id else "response",
                original_id,
            )
            for page_id, payload, original_id in payloads
        ],
    )


def test_archives_roll_over_and_task_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    original_write = warc._write

    def write_then_fail_first_attempt(*args):
        yield from original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up fault")

    monkeypatch.setattr(warc, "_write", write_then_fail_first_attempt)
    duplicates_df = pages(
        spark,
        *(
            (page_id, f"http://a.example/{page_id}", "x" * 2000)
            for page_id in range(30)
        ),
    )
    archives_df = warc.write_pages(duplicates_df, tmp_path / "streams", archive_bytes=1)
    assert archives_df.count() == len(list(tmp_path.glob("streams/*"))) == 30
    records = warc.read_records(
        warc.read_index(warc.normalise_archives(archives_df, tmp_path / "out"))
    ).collect()
    [response] = (record for record in records if record.payload is not None)
    assert (response.url, response.payload) == ("http://a.example/29", b"x" * 2000)
    assert [record.fields.get("warc-refers-to") for record in records].count(
        response.record_id
    ) == 29


def test_empty_input_returns_no_records(spark, tmp_path):
    pages(spark).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, tmp_path).collect() == []


def test_job_matches_sql_definition(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    job = queries.archived_pages
    columns, expected = run_sql(data_dir, queries.get_sql_definition(job))
    result = job(spark, data_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)
