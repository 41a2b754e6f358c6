"""Streaming jobs that track each drive's current state, pre-failure warnings and reporting gaps.

Rows are aggregated before the shuffle, so a drive that floods the feed does not cause task skew.
Each batch upserts only the drives that it changes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    sort_array,
    struct,
)

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.smart import warns
from platterwatch.schema import DRIVE_KEY, KEY, SQL_TYPES
from platterwatch.sinks.batches import KeyedTable
from platterwatch.streaming.job import StreamJob
from platterwatch.streaming.ledger import Changelog

_DRIVE_KEY_SCHEMA = "model string, serial_number string"


class DriveStatus(StreamJob):
    """Tracks each drive's state as of its latest day. Late or duplicate reports cannot roll the state back."""

    LATEST = ["vault_id", "smart_5_raw", "smart_9_raw", "smart_197_raw"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        latest_fields = [f"{name} {SQL_TYPES[name]}" for name in self.LATEST]
        self._ledger = Changelog(
            spark, f"{self.folder}/ledger", ["failure smallint", *latest_fields]
        )
        state_schema = f"days_reported bigint, failed_days array<date>, last_day date, load_seq bigint, {', '.join(latest_fields)}"
        self._drives = KeyedTable(
            spark,
            f"{self.folder}/drives",
            f"{_DRIVE_KEY_SCHEMA}, {state_schema}",
            DRIVE_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("load_seq", *KEY, "failure", *self.LATEST)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = select_dated_rows(
            self._ledger.record(batch, batch_id), "*"
        ).selectExpr(
            *DRIVE_KEY,
            "weight AS days_reported",
            "if(failure = 1 AND weight = 1, day, NULL) AS newly_failed",
            "if(failure = 1 AND weight = -1, day, NULL) AS withdrawn",
            "day AS last_day",
            "load_seq",
            *self.LATEST,
        )
        # A retracted row has the same day as its replacement, so break ties by the lower load_seq.
        latest_sql = f"max_by(struct(last_day, load_seq, {', '.join(self.LATEST)}), struct(last_day, ~load_seq))"
        retained_failures_sql = "array_except(coalesce(first(failed_days, true), array()), collect_set(withdrawn))"
        previous_state = self._drives.rows_for(changes, before=batch_id)
        merged = (
            previous_state.unionByName(changes, allowMissingColumns=True)
            .groupBy(*DRIVE_KEY)
            .agg(
                expr("sum(days_reported) AS days_reported"),
                expr(
                    f"array_union({retained_failures_sql}, collect_set(newly_failed)) AS failed_days"
                ),
                expr(f"{latest_sql} AS latest"),
            )
        )
        self._drives.write(
            batch_id,
            merged.select(*DRIVE_KEY, "days_reported", "failed_days", "latest.*"),
        )

    def result(self) -> DataFrame:
        failed_day = array_min("failed_days").alias("failed_day")
        return self._drives.read().select(
            *DRIVE_KEY, "last_day", "days_reported", failed_day, *self.LATEST
        )


class FailuresWithWarnings(StreamJob):
    """Matches each failure with the drive's warnings in the lookback window, regardless of arrival order.

    A changelog deduplicates rows per drive and day. The state table stores the failure days and warning
    days of every drive that has had either.
    """

    SIGNALS = ["failed", "warned"]

    def __init__(self, spark: SparkSession, folder: str, lookback_days: int = 14):
        super().__init__(spark, folder)
        self._lookback_days = lookback_days
        self._ledger = Changelog(
            spark, f"{self.folder}/ledger", [f"{name} boolean" for name in self.SIGNALS]
        )
        schema = (
            f"{_DRIVE_KEY_SCHEMA}, failed_days array<date>, warned_days array<date>"
        )
        self._signals = KeyedTable(spark, f"{self.folder}/signals", schema, DRIVE_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "load_seq", *KEY, expr("failure <=> 1 AS failed"), warns().alias("warned")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = select_dated_rows(
            self._ledger.record(batch, batch_id).filter("failed OR warned"),
            *DRIVE_KEY,
            "weight",
            *self.SIGNALS,
        )
        merge_exprs = (
            expr(
                f"""
                array_union(
                    array_except(flatten(collect_list({name}_days)), collect_set(if({name} AND weight < 0, day, NULL))),
                    collect_set(if({name} AND weight > 0, day, NULL))) AS {name}_days"""
            )
            for name in self.SIGNALS
        )
        previous_state = self._signals.rows_for(changes, before=batch_id)
        self._signals.write(
            batch_id,
            previous_state.unionByName(changes, allowMissingColumns=True)
            .groupBy(*DRIVE_KEY)
            .agg(*merge_exprs),
        )

    def result(self) -> DataFrame:
        failures = self._signals.read().selectExpr(
            *DRIVE_KEY, "explode(failed_days) AS failed_day", "warned_days"
        )
        recent_warnings_sql = f"filter(warned_days, day -> day < failed_day AND day >= failed_day - {self._lookback_days})"
        return failures.withColumn("recent", expr(recent_warnings_sql)).selectExpr(
            *DRIVE_KEY,
            "failed_day",
            "bigint(size(recent)) AS warning_days",
            "array_min(recent) AS first_warning_day",
            "array_max(recent) AS last_warning_day",
        )


class SilentDrives(StreamJob):
    """Detects drives that stop reporting without having failed. A gap stays open until the drive reports again.

    The state table stores each drive's reporting sessions (``spells``); gaps are the intervals between them.
    The feed's latest arrival serves as the current time, so a stalled feed does not trigger alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session_timeout: timedelta = timedelta(hours=72),
    ):
        super().__init__(spark, folder)
        self._patience = f"INTERVAL '{int(session_timeout.total_seconds())}' SECOND"
        session_type = "struct<first_heard timestamp_ntz, last_heard timestamp_ntz, failed boolean>"
        self._spells = KeyedTable(
            spark,
            f"{self.folder}/spells",
            f"{_DRIVE_KEY_SCHEMA}, spells array<{session_type}>",
            DRIVE_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrivals = stream.filter("arrived_at IS NOT NULL")
        return arrivals.selectExpr(
            *DRIVE_KEY,
            "arrived_at AS first_heard",
            "arrived_at AS last_heard",
            "failure <=> 1 AS failed",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        session_aggs = [
            F.min("first_heard").alias("first_heard"),
            *(F.max(name).alias(name) for name in ("last_heard", "failed")),
        ]
        # Each period is as long as the session timeout, so all its arrivals belong to the same session.
        period = expr(
            f"(first_heard - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {self._patience} AS period"
        )
        intervals = batch.groupBy(*DRIVE_KEY, period).agg(*session_aggs).drop("period")
        intervals = intervals.union(
            self._spells.rows_for(batch, before=batch_id).select(
                *DRIVE_KEY, inline("spells")
            )
        )

        drive_window = Window.partitionBy(*DRIVE_KEY).orderBy("first_heard")
        previous_end = F.max("last_heard").over(
            drive_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals = intervals.withColumn(
            "returns", col("first_heard") > previous_end + expr(self._patience)
        )
        sessions = (
            intervals.withColumn("spell", count_if("returns").over(drive_window))
            .groupBy(*DRIVE_KEY, "spell")
            .agg(*session_aggs)
        )
        sorted_sessions = sort_array(
            collect_list(struct("first_heard", "last_heard", "failed"))
        )
        self._spells.write(
            batch_id, sessions.groupBy(*DRIVE_KEY).agg(sorted_sessions.alias("spells"))
        )

    def result(self) -> DataFrame:
        drives = self._spells.read()
        latest_arrival = drives.select(F.max(array_max("spells.last_heard"))).scalar()
        pre_failure_sessions_sql = "slice(spells, 1, int(array_position(array_append(spells.failed, true), true)) - 1)"
        gap_sql = "struct(spell.last_heard AS last_heard, get(spells, i + 1).first_heard AS heard_again)"
        gaps = drives.selectExpr(
            *DRIVE_KEY,
            f"inline(transform({pre_failure_sessions_sql}, (spell, i) -> {gap_sql}))",
        )
        return gaps.filter(
            coalesce("heard_again", latest_arrival)
            > expr(f"last_heard + {self._patience}")
        )
