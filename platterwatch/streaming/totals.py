"""Incremental aggregates. Each batch's changes are merged into the stored table without reaggregating history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, trunc

from platterwatch.functions.capacity import capacity_or_zero
from platterwatch.functions.days import parse_calendar_day, select_dated_rows
from platterwatch.functions.rates import (
    exposure_count_aggs,
    with_annualized_failure_rate,
)
from platterwatch.functions.smart import warns
from platterwatch.reliability.rates import model_exposure
from platterwatch.sinks.batches import VersionedTable, upsert_totals
from platterwatch.streaming.job import StreamJob
from platterwatch.streaming.ledger import Changelog

# The table version that contains only historical data. Spark batch IDs start at 0.
HISTORY_BATCH_ID = -1

_EXPOSURE_EXPRS = ["weight AS drive_days", "if(failure = 1, weight, 0) AS failures"]
_RATE_SCHEMA = "drive_days bigint, failures bigint, annual_failure_rate double"


class LiveFailureRates(StreamJob):
    """Failure rates per model, computed over the stored history plus new rows from the feed.

    The first job created for a directory aggregates the history; later jobs reuse that result.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self._ledger = Changelog(
            spark, f"{self.folder}/ledger", ["failure smallint"], history
        )
        self._rates = VersionedTable(
            spark, f"{self.folder}/rates", f"model string, {_RATE_SCHEMA}"
        )
        self._rates.write(
            HISTORY_BATCH_ID, with_annualized_failure_rate(model_exposure(history))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self._ledger.record(batch_df, batch_id).selectExpr(
            "model", *_EXPOSURE_EXPRS
        )
        self._rates.write(
            batch_id,
            with_annualized_failure_rate(
                upsert_totals(self._rates.read(), changes_df, ["model"])
            ),
        )

    def result(self) -> DataFrame:
        return self._rates.read().filter("failures > 0")


class MonthlySummary(StreamJob):
    """Failure rates per model and month, updated with each batch's new rows, including late arrivals.

    Batch jobs can call ``process`` directly with increasing batch IDs.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self._ledger = Changelog(
            spark, f"{self.folder}/ledger", ["failure smallint"], history
        )
        schema = f"model string, month_start date, {_RATE_SCHEMA}, rows_added bigint"
        self._summary = VersionedTable(spark, f"{self.folder}/summary", schema)
        by_model_month = select_dated_rows(history, "model", "failure").groupBy(
            "model", trunc("day", "month").alias("month_start")
        )
        self._summary.write(
            HISTORY_BATCH_ID,
            with_annualized_failure_rate(
                by_model_month.agg(*exposure_count_aggs(), lit(0).alias("rows_added"))
            ),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = select_dated_rows(
            self._ledger.record(batch_df, batch_id), "model", "failure", "weight"
        )
        changes_df = changes_df.selectExpr(
            "model",
            "trunc(day, 'month') AS month_start",
            *_EXPOSURE_EXPRS,
            "weight AS rows_added",
        )
        self._summary.write(
            batch_id,
            with_annualized_failure_rate(
                upsert_totals(
                    self._summary.read(), changes_df, ["model", "month_start"]
                )
            ),
        )

    def result(self) -> DataFrame:
        return self._summary.read()


class DailyFleet(StreamJob):
    """Drive, failure and warning counts and total capacity per day and datacenter. Late rows update past days."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        value_fields = [
            "datacenter string",
            "failure smallint",
            "warns boolean",
            "capacity_bytes bigint",
        ]
        self._ledger = Changelog(spark, f"{self.folder}/ledger", value_fields)
        metrics_schema = "reporting bigint, failures bigint, warnings bigint, capacity_bytes decimal(38,0)"
        self._days = VersionedTable(
            spark,
            f"{self.folder}/days",
            f"report_day date, datacenter string, {metrics_schema}",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "load_seq",
            "date",
            "model",
            "serial_number",
            "datacenter",
            "failure",
            "capacity_bytes",
            warns().alias("warns"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changelog_df = self._ledger.record(batch_df, batch_id)
        changes_df = select_dated_rows(
            changelog_df, "*", capacity_or_zero().alias("capacity")
        ).selectExpr(
            "day AS report_day",
            "coalesce(datacenter, 'unknown') AS datacenter",
            "weight AS reporting",
            "if(failure = 1, weight, 0) AS failures",
            "if(warns, weight, 0) AS warnings",
            "if(weight > 0, capacity, -capacity) AS capacity_bytes",
        )
        self._days.write(
            batch_id,
            upsert_totals(
                self._days.read(), changes_df, ["report_day", "datacenter"]
            ).filter("reporting > 0"),
        )

    def result(self) -> DataFrame:
        return self._days.read()


class ArrivalMonitor(StreamJob):
    """Feed health metrics per arrival hour: counts of received, duplicate, undated and late rows."""

    def __init__(self, spark: SparkSession, folder: str, late_after_days: int = 2):
        super().__init__(spark, folder)
        self._late_after_days = late_after_days
        self._ledger = Changelog(
            spark, f"{self.folder}/ledger", ["hour_start timestamp_ntz"]
        )
        metrics_schema = "received bigint, repeats bigint, undated bigint, late bigint, max_lag_days int"
        self._hours = VersionedTable(
            spark, f"{self.folder}/hours", f"hour_start timestamp_ntz, {metrics_schema}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Avoid date_trunc: it converts through the session time zone, where daylight saving time skips some hours.
        hour_start_expr = "make_timestamp_ntz(year(arrived_at), month(arrived_at), day(arrived_at), hour(arrived_at), 0, 0)"
        lag_days = datediff(col("arrived_at").cast("date"), parse_calendar_day())
        return stream_df.select(
            "load_seq",
            "date",
            "model",
            "serial_number",
            expr(hour_start_expr).alias("hour_start"),
            lag_days.alias("lag_days"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Count every row as a duplicate, then subtract the rows that the changelog accepts as first occurrences.
        arrivals_df = batch_df.selectExpr(
            "hour_start",
            "1",
            "1",
            "int(lag_days IS NULL)",
            f"if(lag_days > {self._late_after_days}, 1, 0)",
            "lag_days",
        )
        adjustments_df = self._ledger.record(batch_df, batch_id).selectExpr(
            "hour_start", "0", "-weight", "0", "0", "NULL"
        )
        sum_aggs = (
            F.sum(name).alias(name)
            for name in ("received", "repeats", "undated", "late")
        )
        by_hour = (
            self._hours.read()
            .union(arrivals_df)
            .union(adjustments_df)
            .groupBy("hour_start")
        )
        self._hours.write(
            batch_id,
            by_hour.agg(*sum_aggs, F.max("max_lag_days").alias("max_lag_days")),
        )

    def result(self) -> DataFrame:
        return self._hours.read()
