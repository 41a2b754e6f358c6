"""Tests for streaming job output between micro-batches and for crash recovery."""

import os
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from platterwatch import Store
from platterwatch.definitions import get_sql_definition
from platterwatch.models.failure_risk import RiskModel
from platterwatch.sinks.batches import BatchLog, VersionedTable
from platterwatch.sources.discovery import find_sources
from platterwatch.sources.tables import FEED_SCHEMA, drive_stats, incoming_stats
from platterwatch.streaming import queries
from platterwatch.streaming.alerts import SmartAlerts
from platterwatch.streaming.drives import (
    DriveStatus,
    SilentDrives,
    FailuresWithWarnings,
)
from platterwatch.streaming.loader import StreamLoader
from platterwatch.streaming.replay import split_into_batches
from platterwatch.streaming.scoring import RiskScores
from platterwatch.streaming.totals import (
    ArrivalMonitor,
    DailyFleet,
    LiveFailureRates,
    MonthlySummary,
)
from platterwatch.workspace import Workspace
from tests import hostile_tables
from tests.support import assert_same_rows, run_sql, write_files

NOON = datetime(2024, 7, 1, 12)


def deliver_and_process(job, *rows):
    """Append rows to the inbox, process them and return the job's result. Fields default to one healthy drive."""
    defaults = {
        "load_seq": 0,
        "arrived_at": NOON,
        "date": "2024-07-01",
        "model": "M",
        "serial_number": "1",
        "failure": 0,
    }
    inbox = f"{job.folder}-inbox"
    input_df = job.spark.createDataFrame([defaults | row for row in rows], FEED_SCHEMA)
    input_df.coalesce(1).write.mode("append").parquet(inbox)
    job.catch_up(inbox)
    return job.result().collect()


def crash_before_commit(job, run_job):
    """Simulate a crash after the job writes a batch's output but before Spark commits the batch."""
    original_process = job.process

    def process_then_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise ConnectionError("made-up crash")

    job.process = process_then_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_job()


@pytest.mark.parametrize(
    ("job_class", "query", "order"),
    [
        (LiveFailureRates, queries.stream_failure_rates, "arrived_at"),
        (ArrivalMonitor, queries.stream_arrival_lag, "load_seq"),
        (DriveStatus, queries.stream_drive_status, "arrived_at"),
        (FailuresWithWarnings, queries.stream_warned_failures, "arrived_at"),
        (SilentDrives, queries.stream_silent_drives, "load_seq"),
        (SmartAlerts, queries.stream_smart_alerts, "load_seq"),
    ],
)
def test_result_is_unaffected_by_batch_boundaries_and_replay(
    spark, tmp_path, job_class, query, order
):
    hostile_tables.write(tmp_path, seed=11)
    inbox = str(tmp_path / "inbox")
    history = [drive_stats(spark, tmp_path)] if job_class is LiveFailureRates else []
    make_job = partial(job_class, spark, tmp_path / "job", *history)
    for i, batch_df in enumerate(
        split_into_batches(incoming_stats(spark, tmp_path), order, waves=3)
    ):
        batch_df.write.mode("append").parquet(inbox)
        if i == 1:
            failing_job = make_job()
            crash_before_commit(failing_job, partial(failing_job.catch_up, inbox))
        make_job().catch_up(inbox)
    assert_same_rows(
        make_job().result(), run_sql(tmp_path, get_sql_definition(query))[1]
    )


@pytest.mark.parametrize(
    ("job_class", "query"),
    [
        (LiveFailureRates, queries.stream_failure_rates),
        (MonthlySummary, queries.refresh_failure_summary),
        (DailyFleet, queries.stream_daily_fleet),
        (ArrivalMonitor, queries.stream_arrival_lag),
        (DriveStatus, queries.stream_drive_status),
        (FailuresWithWarnings, queries.stream_warned_failures),
        (SilentDrives, queries.stream_silent_drives),
        (SmartAlerts, queries.stream_smart_alerts),
    ],
)
def test_shuffled_input_matches_sql_at_minimum_batch_size(
    spark, tmp_path, job_class, query
):
    hostile_tables.write(tmp_path, seed=12)
    history = (
        [drive_stats(spark, tmp_path)]
        if job_class in (LiveFailureRates, MonthlySummary)
        else []
    )
    incoming_stats(spark, tmp_path).repartition(3).write.parquet(
        str(tmp_path / "inbox")
    )
    job = job_class(spark, tmp_path / "job", *history)
    job.catch_up(str(tmp_path / "inbox"), max_batch_bytes=1)
    assert_same_rows(job.result(), run_sql(tmp_path, get_sql_definition(query))[1])


def test_risk_scores_are_independent_of_batch_size(spark, tmp_path):
    hostile_tables.write(tmp_path, seed=12)
    model_path = str(tmp_path / "model")
    inbox = str(tmp_path / "inbox")
    RiskModel.learn(drive_stats(spark, tmp_path)).save(model_path)
    incoming_stats(spark, tmp_path).repartition(3).write.parquet(inbox)
    single_batch_job, multi_batch_job = (
        RiskScores(spark, tmp_path / name, model_path) for name in ("whole", "cut")
    )
    single_batch_job.catch_up(inbox)
    multi_batch_job.catch_up(inbox, max_batch_bytes=1)
    assert_same_rows(multi_batch_job.result(), single_batch_job.result().collect())


def test_reporting_gap_opens_after_timeout_and_closes_on_next_report(spark, tmp_path):
    job = SilentDrives(spark, tmp_path / "job")
    deadline = NOON + timedelta(hours=72)
    assert (
        deliver_and_process(job, {}, {"serial_number": "2", "arrived_at": deadline})
        == []
    )
    assert deliver_and_process(
        job, {"serial_number": "2", "arrived_at": deadline + timedelta(microseconds=1)}
    ) == [("M", "1", NOON, None)]
    assert deliver_and_process(job, {"arrived_at": deadline + timedelta(hours=1)}) == [
        ("M", "1", NOON, deadline + timedelta(hours=1))
    ]


def test_late_row_with_lower_load_seq_replaces_duplicate(spark, tmp_path):
    job = DailyFleet(spark, tmp_path / "job")
    day = date(2024, 7, 1)
    duplicate_row = {
        "load_seq": 5,
        "datacenter": "east",
        "failure": 1,
        "capacity_bytes": 8,
    }
    assert deliver_and_process(job, duplicate_row) == [(day, "east", 1, 1, 0, 8)]
    assert deliver_and_process(
        job, {"load_seq": 2, "smart_5_raw": 3}, {"load_seq": 9, "failure": 1}
    ) == [(day, "unknown", 1, 0, 1, 0)]


def test_late_reading_that_would_invalidate_alert_raises(spark, tmp_path):
    job = SmartAlerts(spark, tmp_path / "job")
    alerts = deliver_and_process(job, {"load_seq": 5, "smart_5_raw": 3})
    with pytest.raises(
        StreamingQueryException, match="load_seq 2 arrived after the alert at 5"
    ):
        deliver_and_process(job, {"load_seq": 2, "smart_5_raw": 9})
    assert job.result().collect() == alerts == [(5, 5, "M", "1", "2024-07-01", 3, 0)]


def test_follow_loads_each_file_exactly_once_in_arrival_order(spark, tmp_path):
    header = "date,serial_number,model,capacity_bytes,failure\n"
    root = write_files(
        tmp_path / "in",
        {"a.csv": header + "d,1,M,1,0", "_b.csv": header + "d,1,M,2,1", "c.csv": ""},
    )
    os.utime(root / "_b.csv", (1000, 1000))
    store = Store(spark, tmp_path / "store")
    failing_loader = StreamLoader(store, tmp_path / "job")
    crash_before_commit(failing_loader, partial(failing_loader.follow, [root]))

    write_files(root, {"0.csv": header + "d,1,M,3,0\nd,2,M,3,0"})
    StreamLoader(store, tmp_path / "job").follow([root])
    assert_same_rows(
        store.sql("SELECT serial_number, capacity_bytes FROM drive_stats"),
        [("1", 2), ("2", 3)],
    )
    assert_same_rows(
        store.load_report().select("file_path", "status", "rows_inserted"),
        [
            ("in/a.csv", "loaded", 0),
            ("in/_b.csv", "loaded", 1),
            ("in/c.csv", "empty", 0),
            ("in/0.csv", "loaded", 1),
        ],
    )


def test_earliest_file_takes_precedence_across_notifications_and_batches(
    spark, tmp_path
):
    header = "date,serial_number,model,capacity_bytes,failure\n"
    root = write_files(
        tmp_path / "in",
        {"later.csv": header + "d,1,M,2,0", "sooner.csv": header + "d,1,M,1,0"},
    )
    os.utime(root / "sooner.csv", (1000, 1000))
    loader = StreamLoader(Store(spark, tmp_path / "store"), tmp_path / "job")
    with Workspace(spark, "test") as workspace:
        for name in ("later.csv", "sooner.csv"):
            loader.announce(find_sources([root / name], workspace))
    loader.catch_up(loader.inbox, max_batch_bytes=1)
    assert_same_rows(loader.result().select("capacity_bytes"), [(1,)])
    assert loader.store.load_report().select("finished_at").distinct().count() == 2


def test_rejects_bracketed_inbox_path_to_avoid_duplicate_reads(spark, tmp_path):
    with pytest.raises(ValueError, match="no brackets"):
        deliver_and_process(ArrivalMonitor(spark, tmp_path / "job[1]"), {})


def test_batch_prunes_by_month_bounds_file_count_and_writes_only_updated_drives(
    spark, tmp_path
):
    days = [date(2024, 1, 1) + timedelta(days=6 * i) for i in range(30)]
    for batch_id, day in enumerate(days):
        if batch_id % 8 == 0:
            job = DriveStatus(spark, tmp_path)
        if day == days[-1]:
            # Corrupt the other months' partitions so that the last batch fails if it reads any of them.
            for path in tmp_path.glob("ledger/*/month=20240[1-5]/*.parquet"):
                path.write_bytes(b"damaged")
        serial_numbers = ["steady", f"passing {batch_id}"]
        rows = [
            {
                "load_seq": 2 * batch_id + n,
                "date": str(day),
                "model": "M",
                "serial_number": serial_numbers[n],
            }
            for n in (0, 1)
        ]
        job.process(
            spark.createDataFrame(pa.Table.from_pylist(rows)).to(
                StructType.fromDDL(FEED_SCHEMA)
            ),
            batch_id,
        )
        assert (
            len(job._ledger.counted().inputFiles()) <= 12
            and len(job.result().inputFiles()) <= 8
        )
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in tmp_path.glob(f"drives/{batch_id}_*/*.parquet")
            )
            == 2
        )
    status_df = job.result().select("serial_number", "days_reported")
    assert_same_rows(
        status_df, [("steady", 30), *((f"passing {i}", 1) for i in range(30))]
    )
    active_paths = "".join(status_df.inputFiles() + job._ledger.counted().inputFiles())
    assert job.retired_locations() and not any(
        f"{location}/" in active_paths for location in job.retired_locations()
    )


def test_batch_log_is_idempotent_and_ignores_incomplete_batches(spark, tmp_path):
    log = BatchLog(spark, tmp_path, "id bigint")
    Path(log.write(0, spark.range(5)), "_SUCCESS").unlink()
    assert log.read().count() == 0
    log.write(0, spark.range(2))
    log.write(0, spark.range(9))
    log.write(1, spark.range(1))
    assert (log.read().count(), log.read(before=1).count()) == (3, 2)


def test_versioned_table_deletes_only_old_versions_it_wrote(spark, tmp_path):
    VersionedTable(spark, tmp_path, "id bigint").write(0, spark.range(1))
    table = VersionedTable(spark, tmp_path, "id bigint", kept_for=0)
    for batch_id in (1, 2, 1):
        table.write(batch_id, spark.range(10 * batch_id))
    assert (
        sorted(path.name[0] for path in tmp_path.iterdir()),
        table.read().count(),
    ) == (["0", "2"], 20)
