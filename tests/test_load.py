"""Load and store tests on small directory trees with hand-computed results. The malformed files are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from platterwatch import LoadHalted, SchemaTooNew, Store, StoreBusy, files, load
from platterwatch.plans import load as load_module
from platterwatch.schema import COLUMNS, DRIVE_STATS
from platterwatch.sinks import layout
from platterwatch.sinks.store import Generation
from tests.support import assert_same_rows, make_drive_df, write_files, zip_bytes

HEADER = "date,serial_number,model,capacity_bytes,failure\n"

FIRST_DELIVERY = {
    "a_old.csv": """date,serial_number,model,capacity_bytes,failure,smart_1_normalized,smart_1_raw
2024-01-01,A1,ALPHA,4000,0,100,7
2024-01-01,A2,ALPHA,4000,0,,
2024-01-01,B1,BETA,8000,0,99,3
2024-01-01,C1,GAMMA,-1,0,98,0
2024-01-01, A1 , ALPHA ,4000,1,1,1
2024-01-01,B2,BETA,,1,97,1
2024-01-01,B2,BETA,8000,0,96,2
""",
    "b_new.CSV": '''Model, date,serial_number,failure,capacity_bytes,datacenter,pod_slot_num,smart_1_raw,smart_255_raw
ALPHA,2024-01-02,A1,1,4000,dc1,007,8,9223372036854775807
ALPHA,2024-01-02,A2,2,4e3,dc1,008,n/a,
BETA,2024-01-02,B1,1.0,8000,dc2,,4,
BETA,2024-01-01,B1,1,8000,dc2,,5,
"DELTA, ""X""",2024-01-02,A1,0,1000,,,,
''',
    "c_pack.zip": zip_bytes(
        ("z.csv", HEADER + "2024-01-03,A2,ALPHA,4000,0\n2024-1-3,A2,ALPHA,4000,0\n"),
        ("bad.csv", HEADER + "2024-01-03,B2,BETA,8000,1\n2024-01-03,C1,GAMMA\n"),
        ("a.csv", HEADER + "2024-01-03,A2,ALPHA,4000,1\n2024-01-03,B2,BETA,8000,0\n"),
        ("__MACOSX/m.csv", HEADER + "2024-01-01,Z1,SKIPPED,1,1\n"),
    ),
    "d_header_only.csv": HEADER,
    "e_no_failure.csv": "date,serial_number,model,capacity_bytes\n2024-01-04,A2,ALPHA,4000\n",
    "__MACOSX/m.csv": HEADER + "2024-01-01,Z1,SKIPPED,1,1\n",
    "notes.txt": HEADER + "2024-01-01,Z1,SKIPPED,1,1\n",
}
WIDE_FILE = (
    ",".join(COLUMNS[::-1]) + "\n" + ",".join(map(str, reversed(range(len(COLUMNS)))))
)
CORRECTION = {
    "f.csv": HEADER + "2024-01-01,C1,GAMMA,2000,1\n2024-01-04,C1,GAMMA,2000,1\n"
}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "the fleet's store[2]{*}")


def add_drive(store, serial_number, **options):
    with store.run(**options) as run:
        run.add(
            make_drive_df(
                store.spark,
                "date model serial_number load_seq",
                ("d", "M", serial_number, 1),
            ),
            "load_seq",
        )


def stored_serial_numbers(store):
    return sorted(
        row.serial_number
        for row in store.view("drive_stats").select("serial_number").collect()
    )


def snapshot_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_load_inserts_new_keys_and_updates_views(store, tmp_path):
    initial_root = write_files(tmp_path / "in", FIRST_DELIVERY)
    report_df = load([initial_root], store)
    count_columns = [
        "rows_read",
        "rows_incomplete",
        "rows_duplicate",
        "rows_inserted",
        "cells_uncastable",
    ]
    assert_same_rows(
        report_df.select("file_path", "member_name", "status", *count_columns),
        [
            ("in/a_old.csv", None, "loaded", 7, 1, 1, 5, 0),
            ("in/b_new.CSV", None, "loaded", 5, 0, 1, 4, 1),
            ("in/c_pack.zip", "z.csv", "loaded", 2, 0, 0, 2, 0),
            ("in/c_pack.zip", "bad.csv", "malformed", 0, 0, 0, 0, 0),
            ("in/c_pack.zip", "a.csv", "loaded", 2, 0, 1, 1, 0),
            ("in/d_header_only.csv", None, "empty", 0, 0, 0, 0, 0),
            ("in/e_no_failure.csv", None, "loaded", 1, 1, 0, 0, 0),
        ],
    )
    assert all(
        (row.reason is None) == (row.status == "loaded") for row in report_df.collect()
    )
    assert all(
        row.schema_version == 1 and row.started_at < row.finished_at
        for row in report_df.collect()
    )
    assert_same_rows(
        store.view("drive_days"),
        [("ALPHA", 6), ("BETA", 4), ('DELTA, "X"', 1), ("GAMMA", 1)],
    )
    assert_same_rows(store.view("failures"), [("ALPHA", 1), ("BETA", 1)])
    assert store.view("failure_rates").collect() == [
        ("ALPHA", 6, 1, 100 / (6 / 365)),
        ("BETA", 4, 1, 9125.0),
    ]
    query = """
        SELECT date, serial_number, capacity_bytes, failure, datacenter, pod_slot_num, smart_1_raw, smart_255_raw
        FROM drive_stats WHERE (model = 'ALPHA' AND date = '2024-01-02') OR serial_number = 'B1'"""
    assert_same_rows(
        store.sql(query),
        [
            ("2024-01-01", "B1", 8000, 0, None, None, 3, None),
            ("2024-01-02", "B1", 8000, 1, "dc2", None, 4, None),
            ("2024-01-02", "A1", 4000, 1, "dc1", "007", 8, 2**63 - 1),
            ("2024-01-02", "A2", 4000, 2, "dc1", "008", None, None),
        ],
    )

    files_before = snapshot_files(store.location)
    correction_path = write_files(tmp_path / "more", CORRECTION) / "f.csv"
    report_df = load([initial_root, tmp_path / "absent", correction_path], store)
    assert sum(row.rows_inserted for row in report_df.collect()) == 1
    assert store.sql("SELECT * FROM failure_rates WHERE model = 'GAMMA'").collect() == [
        ("GAMMA", 2, 1, 18250.0)
    ]
    assert files_before.items() <= snapshot_files(store.location).items()
    assert [run.opened_at < run.closed_at for run in store.runs().collect()] == [
        True,
        True,
    ]

    load([correction_path], store, clean=True)
    assert store.view("failure_rates").collect() == [("GAMMA", 2, 2, 36500.0)]
    assert (
        store.runs().count()
        == store.load_report().count()
        == len(store.retired_locations())
        == 1
    )


def test_load_without_inputs_creates_table_and_views(spark, store):
    assert load([], store).count() == store.view("failure_rates").count() == 0
    assert store.rows().schema == DRIVE_STATS
    assert store.view("drive_stats").columns == COLUMNS
    inferred_df = spark.read.parquet(
        files.escape_glob(f"{store.location}/generation-000001/drive_stats")
    )
    assert inferred_df.drop("month").columns == COLUMNS


def test_strict_load_keeps_rows_loaded_before_bad_header(store, tmp_path):
    members = [
        ("ok.csv", HEADER + "d,2,M,1,0"),
        ("new.csv", "date,Smart_256_raw\nd,1"),
        ("z.csv", HEADER + "d,3,M,1,0"),
    ]
    root = write_files(
        tmp_path / "in", {"a.csv": HEADER + "d,1,M,1,0", "b.zip": zip_bytes(*members)}
    )
    with pytest.raises(LoadHalted, match="in/b.zip!new.csv.*smart_256_raw") as exc_info:
        load([root], store, strict=True)
    assert (exc_info.value.member_no, exc_info.value.column) == (2, "smart_256_raw")
    assert stored_serial_numbers(store) == ["1", "2"]


def test_batched_strict_load_reports_every_unit(store, tmp_path):
    contents = {f"{n}.csv": f"{HEADER}d,{n},M,1,0" for n in range(6)} | {
        "1.csv": HEADER.replace("date", "when") + "d,1,M,1,0"
    }
    with pytest.raises(LoadHalted) as exc_info:
        load(
            [write_files(tmp_path / "in", contents)], store, strict=True, installments=3
        )
    statuses = [
        row.status for row in exc_info.value.report.orderBy("file_path").collect()
    ]
    assert statuses == ["loaded", "bad_header", *["not_reached"] * 4]


def test_row_limit_stops_load_between_units_that_insert_rows(store, tmp_path):
    contents = {
        "a.csv": HEADER,
        "b.csv": HEADER + "d,1,M,1,0",
        "c.csv": HEADER + "d,2,M,1,0",
        "d.csv": "bad\n" * 999,
    }
    root = write_files(tmp_path / "in", contents)
    report_df = load([root], store, installments=3, row_limit=1)
    assert [row.status for row in report_df.orderBy("file_path").collect()] == [
        "empty",
        "loaded",
        *["not_reached"] * 2,
    ]
    assert stored_serial_numbers(store) == ["1"]
    load([root], store, resume=True)
    assert stored_serial_numbers(store) == ["1", "2"]


def test_concurrent_writer_is_rejected_before_writing_unless_it_takes_over(
    spark, store
):
    with pytest.raises(
        StoreBusy, match="taken the store over"
    ), store.run() as first_run:
        files_before = snapshot_files(store.location)
        for write_fn in (
            lambda: add_drive(store, "refused"),
            lambda: load([], store, clean=True),
            store.compact,
        ):
            with pytest.raises(StoreBusy, match="Another run is writing"):
                write_fn()
        assert snapshot_files(store.location) == files_before
        add_drive(store, "second", take_over=True)
        first_run.append(
            make_drive_df(spark, "date model serial_number", ("d", "M", "second"))
        )
    add_drive(store, "third")
    assert stored_serial_numbers(store) == ["second", "third"]


def test_concurrent_loads_do_not_duplicate_keys(store, tmp_path):
    root = write_files(tmp_path / "in", {"a.csv": HEADER + "d,1,M,1,0"})
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(load, [root], store) for _ in range(2)]
    assert sorted(type(future.exception()).__name__ for future in futures) == [
        "NoneType",
        "StoreBusy",
    ]
    assert stored_serial_numbers(store) == ["1"]


def test_failed_wide_row_write_commits_no_rows_from_unit(store, tmp_path, monkeypatch):
    original_unpack = layout.unpack

    def fail_if_wide(packed_df, columns):
        return original_unpack(
            packed_df.filter(
                "assert_true(size(smart_nos) = 0, 'made-up fault') IS NULL"
            ),
            (),
        )

    monkeypatch.setattr(layout, "unpack", fail_if_wide)
    root = write_files(
        tmp_path / "in", {"a.csv": WIDE_FILE + "\n" + "," * 516 + "0,1,M,narrow,d"}
    )
    with pytest.raises(Exception, match="made-up fault"):
        load([root], store)
    assert store.rows().count() == store.load_report().count() == 0


def test_resumed_load_skips_units_already_in_load_report(
    spark, store, tmp_path, monkeypatch
):
    contents = {
        f"{n}.csv": f"{HEADER}d,shared,M,{n},0\nd,{n},M,{n},0\n" for n in range(3)
    }
    root = write_files(tmp_path / "in", contents)
    original_publish_pending = Generation.publish_pending

    def crash_before_second_report(generation):
        if any(Path(generation.report_location).glob("*.parquet")):
            for path in Path(generation.pending_location).rglob("month=0/*.parquet"):
                path.rename(Path(generation.table_location, "month=0", path.name))
            raise ConnectionError
        original_publish_pending(generation)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Generation, "publish_pending", crash_before_second_report)
        load([root], store, installments=3)
    assert store.rows().count() == 3

    reopened_store = Store(spark.newSession(), store.location)
    report_df = load([root], reopened_store, resume=True)
    assert_same_rows(report_df.select("file_path", "rows_inserted"), [("in/2.csv", 1)])
    insert_counts_df = reopened_store.load_report().select("file_path", "rows_inserted")
    assert_same_rows(
        insert_counts_df, [("in/0.csv", 2), ("in/1.csv", 1), ("in/2.csv", 1)]
    )
    stored_df = reopened_store.rows().select("serial_number", "capacity_bytes")
    assert_same_rows(stored_df, [("shared", 0), ("0", 0), ("1", 1), ("2", 2)])
    assert sorted(run.closed_at is None for run in reopened_store.runs().collect()) == [
        False,
        True,
    ]


def test_orphaned_task_output_from_killed_run_is_not_published(store):
    add_drive(store, "1")
    table_dir = Path(store.location, "generation-000001", "drive_stats")
    [stored_file] = table_dir.glob("month=0/part-*.parquet")
    write_files(
        table_dir,
        {
            "_temporary/0/task_1_0001_m_000000/month=0/part-left.parquet": stored_file.read_bytes()
        },
    )
    write_files(
        table_dir.parent,
        {
            "pending/killed/0/drive_stats/month=0/part-left.parquet": stored_file.read_bytes()
        },
    )
    add_drive(store, "2")
    assert stored_serial_numbers(store) == ["1", "2"]


def test_failed_clean_load_preserves_existing_data(store, tmp_path, monkeypatch):
    add_drive(store, "kept")
    monkeypatch.setattr(load_module, "read_typed", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        load([write_files(tmp_path / "more", CORRECTION)], store, clean=True)
    add_drive(store, "later")
    assert stored_serial_numbers(store) == ["kept", "later"]


def test_newer_schema_version_is_rejected_before_any_write(spark, store):
    add_drive(store, "old")
    store.set_schema_version(2)
    files_before = snapshot_files(store.location)
    with pytest.raises(SchemaTooNew, match="too new"):
        load([], Store(spark.newSession(), store.location))
    assert snapshot_files(store.location) == files_before

    add_drive(store, "new", clean=True)
    assert (store.schema_version(), stored_serial_numbers(store)) == (1, ["new"])


def test_older_schema_version_is_accepted_and_preserved(store):
    add_drive(store, "old")
    store.set_schema_version(0)
    add_drive(store, "new")
    assert (store.schema_version(), stored_serial_numbers(store)) == (0, ["new", "old"])


def test_snapshots_stay_isolated_within_one_query(store):
    add_drive(store, "1")
    snapshot_df = store.rows()
    add_drive(store, "2")
    assert_same_rows(
        snapshot_df.selectExpr("count(*)").union(store.rows().selectExpr("count(*)")),
        [(1,), (2,)],
    )


def test_compaction_merges_files_and_preserves_data_and_metadata(store, tmp_path):
    load([write_files(tmp_path / "in", {"a.csv": HEADER + "d,1,M,1,0"})], store)
    store.set_schema_version(0)
    add_drive(store, "2")
    files_before = store.rows().inputFiles()
    report = store.load_report().collect()
    runs = store.runs().collect()
    store.compact()
    assert len(store.rows().inputFiles()) == len(files_before) - 1
    assert (
        stored_serial_numbers(store),
        store.schema_version(),
        store.load_report().collect(),
    ) == (["1", "2"], 0, report)
    assert set(runs) < set(store.runs().collect())


def test_fully_populated_row_round_trips_through_load_and_compaction(store, tmp_path):
    load(
        [
            write_files(
                tmp_path / "in",
                {"narrow.csv": HEADER + "d,1,M,1,0", "wide.csv": WIDE_FILE},
            )
        ],
        store,
    )
    store.compact()
    wide_row, narrow_row = sorted(store.rows().collect())
    assert list(map(int, wide_row)) == list(range(len(COLUMNS)))
    assert narrow_row == ("d", "1", "M", 1, 0, *[None] * (len(COLUMNS) - 5))


def test_publish_views_registers_existing_store_in_new_database(spark, store):
    add_drive(store, "one")
    reopened_store = Store(spark.newSession(), store.location, database="elsewhere")
    reopened_store.publish_views()
    reopened_store.publish_views()
    assert reopened_store.sql(
        "SELECT month, count(*) FROM drive_stats_by_month GROUP BY month"
    ).collect() == [(0, 1)]
    assert reopened_store.spark.catalog.currentDatabase() == "default"


def test_import_history_rejects_non_empty_store(store):
    add_drive(store, "one")
    with pytest.raises(ValueError, match="already holds rows"):
        store.import_history(store.rows())


def test_reading_missing_store_raises_file_not_found(store):
    with pytest.raises(FileNotFoundError, match="no store"):
        store.rows()
