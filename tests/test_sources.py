"""Tests for listing and reading files. The corrupt text and archives used here are synthetic."""

import errno
import io
import random
import tracemalloc
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, length, spark_partition_id

from platterwatch import files
from platterwatch.operators import joins
from platterwatch.schema import DRIVE_STATS, LEADING_COLUMNS, SMART_COLUMNS
from platterwatch.sources import archives, blocks, delivery, sparse
from platterwatch.sources.discovery import find_sources, path_sort_key
from platterwatch.sources.scans import scan_text
from platterwatch.sources.tree import restore_files
from platterwatch.workspace import Workspace
from tests import plain_load as plain
from tests.support import assert_same_rows, write_files, zip_bytes


@pytest.fixture
def workspace(spark):
    with Workspace(spark, "test") as temp_workspace:
        yield temp_workspace


@pytest.fixture
def tiny_pieces(monkeypatch):
    """Lower the size thresholds so that small test files are split like very large ones."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5)
    monkeypatch.setattr(blocks, "MIN_TASK_BYTES", 1)
    monkeypatch.setattr(blocks, "PIECES_PER_TASK", 200)


def random_csv(rng):
    cells = ["", "a", "é€", '"b"', '""', '"c,\n"', '"\r\n""\n\n"', "d\r", " "]
    lines = [rng.choice(["date,model", '"date\n","model"'])] + [
        ",".join(rng.choices(cells, k=2)) for _ in range(rng.randrange(9))
    ]
    text = rng.choice(["", "\ufeff", "\n" * 30]) + "".join(
        line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines
    )
    offset = rng.randrange(len(text))
    return rng.choice(
        [text, text, text[:-1], text[:offset] + rng.choice('",\n') + text[offset:]]
    ).encode()


def scan(workspace, folder, contents):
    """Write and scan the given files, returning the records of valid units and the status of rejected units."""
    sources_df = find_sources([write_files(folder / "in", contents)], workspace)
    records_df = scan_text(sources_df, workspace, str(folder / "rejects")).select(
        "file_path", "member_no", "row_no", "cells"
    )
    return records_df, workspace.spark.read.parquet(str(folder / "rejects")).select(
        "file_path", "member_no", "status"
    )


@pytest.mark.parametrize("unchecked_bytes", [3, 1 << 20])
def test_split_reads_match_whole_file_reads(
    workspace, tmp_path, tiny_pieces, monkeypatch, unchecked_bytes
):
    monkeypatch.setattr(blocks, "UNCHECKED_BYTES", unchecked_bytes)
    rng = random.Random(3)
    contents = {f"{i}.csv": random_csv(rng) for i in range(200)}
    contents["all.zip"] = zip_bytes(*list(contents.items())[:60])
    units = plain.read_file_units(
        {"file_path": f"in/{name}", "file_bytes": content}
        for name, content in contents.items()
    )
    valid_units = [unit for unit in units if unit.status == "sound"]

    records_df, rejects_df = scan(workspace, tmp_path, contents)
    assert_same_rows(
        rejects_df,
        [(*unit.origin[:2], unit.status) for unit in units if unit not in valid_units],
    )
    assert_same_rows(
        records_df,
        [
            (*unit.origin[:2], *record)
            for unit in valid_units
            for record in unit.records.items()
        ],
    )


@pytest.mark.parametrize("name", ["large.csv", "large.zip"])
def test_large_unit_is_parsed_by_many_tasks(workspace, tmp_path, tiny_pieces, name):
    text = "date,model\n" + '2024-01-01,"two\nlines"\n' * 2000
    root = write_files(
        tmp_path, {name: text if name.endswith("csv") else zip_bytes(("x.csv", text))}
    )
    units_df = archives.list_units(find_sources([root], workspace), path_sort_key())
    blocks_df = blocks.read_blocks(units_df, len(text), len(text))
    sizes = [
        row[1]
        for row in blocks_df.groupBy(spark_partition_id())
        .agg(F.sum(length("text")))
        .collect()
    ]
    assert sum(sizes) == len(text) - len("date,model\n")
    assert (
        max(sizes) <= 1.5 * len(text) / workspace.spark.sparkContext.defaultParallelism
    )


def test_long_record_is_valid_unless_it_has_stray_quote(
    workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10)
    monkeypatch.setattr(blocks, "UNCHECKED_BYTES", 100)
    contents = {
        "long.csv": "date\n" + "x" * 500,
        "stray.csv": 'date\nx"\n' + "y\n" * 500,
        "fine.csv": "date\n" + "y\n" * 500,
    }
    records_df, rejects_df = scan(workspace, tmp_path, contents)
    assert_same_rows(rejects_df, [("in/stray.csv", 0, "malformed")])
    assert records_df.count() == 501


def test_65_mib_cell_is_read_intact_from_csv_and_zip(workspace, tmp_path):
    text = 'date,model\nd,a\nd,"' + ("x" * 1023 + "\n") * (65 << 10) + '"\nd,b\n'
    records_df, rejects_df = scan(
        workspace, tmp_path, {"a.csv": text, "b.zip": zip_bytes(("x.csv", text))}
    )
    assert_same_rows(
        records_df.selectExpr("row_no", "length(cells[1])"),
        [(1, 1), (2, 65 << 20), (3, 1)] * 2,
    )
    assert rejects_df.isEmpty()


@pytest.mark.parametrize(
    ("first", "last"), [('"x', "z"), ('3.5"', '2.5"'), ('"x', '"z"')]
)
def test_stray_quote_in_large_file_uses_bounded_memory(
    tmp_path, monkeypatch, first, last
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1 << 12)
    monkeypatch.setattr(blocks, "UNCHECKED_BYTES", 1 << 14)
    write_files(
        tmp_path, {"a.csv": f"date\n{first}\n" + ("y" * 999 + "\n") * 20_000 + last}
    )
    with files.open_stream(str(tmp_path / "a.csv")) as stream:
        tracemalloc.start()
        texts = [
            block["text"] for block in blocks._cut_blocks(stream, 0, float("inf"), 0)
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert texts == [None] and peak_bytes < 1 << 20


def test_rejected_units_are_excluded_above_list_and_broadcast_thresholds(
    workspace, tmp_path, monkeypatch, tiny_pieces
):
    monkeypatch.setattr(delivery, "MAX_LISTED_UNITS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    records_df, _ = scan(
        workspace,
        tmp_path,
        {
            "ragged.csv": "date\n" + "x\n" * 50 + "x,y",
            "fine.csv": "date\n" + "y\n" * 50,
        },
    )
    assert_same_rows(
        records_df, [("in/fine.csv", 0, row_no, ["y"]) for row_no in range(1, 51)]
    )


def test_corrupt_archive_does_not_fail_scan_or_alter_records(workspace, tmp_path):
    contents = {}
    for method in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_zip = zip_bytes(("x.csv", "date\n2024-01-01\n"), method=method)
        for offset in range(len(valid_zip)):
            contents[f"{method}-{offset}.zip"] = (
                valid_zip[:offset]
                + bytes([valid_zip[offset] ^ 0x29])
                + valid_zip[offset + 1 :]
            )
    records_df, rejects_df = scan(workspace, tmp_path, contents)
    assert records_df.select("row_no", "cells").distinct().collect() == [
        (1, ["2024-01-01"])
    ]
    assert {row.status for row in rejects_df.collect()} == {"unreadable"}


@pytest.mark.parametrize("code", [errno.ETIMEDOUT, errno.EACCES, errno.ENOENT])
def test_transient_storage_error_is_retried_without_rejecting_file(
    workspace, tmp_path, monkeypatch, tiny_pieces, code
):
    original_cut_blocks = blocks._cut_blocks

    def fail_on_first_attempt(*args):
        yield from original_cut_blocks(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError(code, "made-up fault")

    monkeypatch.setattr(blocks, "_cut_blocks", fail_on_first_attempt)
    records_df, rejects_df = scan(
        workspace,
        tmp_path,
        {"a.csv": "date\n1\n2", "b.zip": zip_bytes(("x.csv", "date\n3"))},
    )
    assert_same_rows(
        records_df,
        [
            ("in/a.csv", 0, 1, ["1"]),
            ("in/a.csv", 0, 2, ["2"]),
            ("in/b.zip", 1, 1, ["3"]),
        ],
    )
    assert rejects_df.isEmpty()


def test_timeout_while_opening_archive_is_propagated(monkeypatch):
    class TimeoutStream(io.BytesIO):
        def read(self, size=-1):
            raise OSError(errno.ETIMEDOUT, "made-up timeout")

    monkeypatch.setattr(
        files,
        "open_stream",
        lambda location: TimeoutStream(zip_bytes(("x.csv", "date\n1"))),
    )
    with pytest.raises(TimeoutError):
        archives._read_member_metadata("x.zip")


def test_multi_pass_listing_finds_all_files(workspace, tmp_path):
    names = [f"{a}/{b}/{c}.csv" for a in "ab" for b in ("c", "d/e", "_f") for c in "gh"]
    root = write_files(tmp_path / "in", dict.fromkeys(names, ""))
    (root / "a" / "circle").symlink_to(root)
    sources_df = find_sources([root], workspace, entries_per_task=1)
    assert_same_rows(
        sources_df.select("file_path"), [(f"in/{name}",) for name in names]
    )


def test_large_tree_with_few_folders_is_listed_by_multiple_tasks(workspace, tmp_path):
    root = write_files(
        tmp_path / "in",
        {f"{folder}/{file}.csv": "" for folder in range(150) for file in range(40)},
    )
    files_per_task = [
        row[1]
        for row in find_sources([root], workspace)
        .groupBy(input_file_name())
        .count()
        .collect()
    ]
    assert sum(files_per_task) == 6000 and max(files_per_task) < 3000


def test_find_sources_rejects_single_path_string(workspace):
    with pytest.raises(TypeError):
        find_sources("/deliveries", workspace)


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("in/../../x.csv", 0, b"")], "file_path string, root_no int, file_bytes binary"
    )
    with pytest.raises(Exception, match="not a plain relative path"):
        restore_files(files_df, str(tmp_path / "tree"))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "location", ["/a b/100%/[x]", "file:/a b/100%/[x]", "file:///a b/100%/[x]"]
)
def test_locations_are_neither_unescaped_nor_globbed(location):
    assert files.resolve_filesystem(location)[1] == "/a b/100%/[x]"


@pytest.mark.parametrize("footers_without_a_job", [0, 100])
def test_prunes_only_columns_known_to_be_all_null(
    spark, tmp_path, monkeypatch, footers_without_a_job
):
    monkeypatch.setattr(sparse, "FOOTERS_WITHOUT_A_JOB", footers_without_a_job)
    nulls = pa.nulls(2, pa.int64())
    pq.write_table(
        pa.table({"smart_1_raw": [None, 1], "smart_2_raw": nulls}),
        tmp_path / "a %41.parquet",
        row_group_size=1,
    )
    pq.write_table(
        pa.table({"smart_3_raw": nulls}), tmp_path / "b.parquet", write_statistics=False
    )
    pruned_df = sparse.drop_empty_columns(
        spark.read.schema(DRIVE_STATS).parquet(str(tmp_path))
    )
    assert pruned_df.columns == [*LEADING_COLUMNS, "smart_1_raw", "smart_3_raw"]


@pytest.mark.parametrize(
    ("footers_without_a_job", "files_apart", "parts"),
    [(0, 5, 2), (100, 5, 2), (0, 0, 1)],
)
def test_wide_files_are_read_separately_up_to_file_limit(
    spark, tmp_path, monkeypatch, footers_without_a_job, files_apart, parts
):
    monkeypatch.setattr(sparse, "FOOTERS_WITHOUT_A_JOB", footers_without_a_job)
    monkeypatch.setattr(sparse, "MAX_FILES_APART", files_apart)
    pq.write_table(pa.table({"smart_1_raw": [1]}), tmp_path / "narrow.parquet")
    pq.write_table(
        pa.table(dict.fromkeys(SMART_COLUMNS[2:], [1])), tmp_path / "wide [1].parquet"
    )
    df = spark.read.schema(DRIVE_STATS).parquet(str(tmp_path))
    assert len(sparse.read_by_width(df)) == parts
    assert_same_rows(sparse.read_packed(df).select(F.size("smart_nos")), [(1,), (508,)])
