"""Alerts for SMART error counters that exceed their high-water mark."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    greatest,
    lit,
    raise_error,
    when,
)

from platterwatch.functions.smart import WARNING_ATTRIBUTES, raw_readings
from platterwatch.schema import DRIVE_KEY, KEY
from platterwatch.sinks.batches import BatchLog, KeyedTable
from platterwatch.streaming.job import StreamJob

_COUNTER_KEY = [*DRIVE_KEY, "attribute_no"]
_ALERT_SCHEMA = (
    "load_seq bigint, attribute_no int, model string, serial_number string, date string, "
    "raw_value bigint, previous_high bigint"
)
_HIGH_WATER_MARK_SCHEMA = "model string, serial_number string, attribute_no int, raw_value bigint, reached_at bigint"


class SmartAlerts(StreamJob):
    """Maintains an append-only log of readings that exceed all earlier ones for the same drive and attribute.

    The high-water mark table has one row per counter that has ever been above 0. Alerts cannot be retracted,
    so deliveries must arrive in ``load_seq`` order: a reading older than its counter's latest alert fails the
    job. Files within a backlog may be in any order; it is processed in ranges of ``span`` ``load_seq`` values.
    """

    needs_order = True

    def __init__(self, spark: SparkSession, folder: str, span: int = 1 << 20):
        super().__init__(spark, folder)
        self._span = span
        self._alerts = BatchLog(spark, f"{self.folder}/alerts", _ALERT_SCHEMA)
        self._highs = KeyedTable(
            spark, f"{self.folder}/highs", _HIGH_WATER_MARK_SCHEMA, _COUNTER_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return raw_readings(stream, WARNING_ATTRIBUTES, "load_seq", *KEY).filter(
            "raw_value > 0"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._alerts.write(
            batch_id,
            self._new_highs(batch, self._highs.rows_for(batch, before=batch_id)),
        )
        new_alerts = self._alerts.batch(batch_id).withColumnRenamed(
            "load_seq", "reached_at"
        )
        self._highs.write(
            batch_id, _aggregate_high_water_marks(new_alerts, *_COUNTER_KEY)
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _new_highs(self, readings: DataFrame, high_water_marks: DataFrame) -> DataFrame:
        """Return the readings that exceed their counter's running maximum.

        The maximum is computed in two stages so that no single task sorts all the readings of a high-volume
        drive: first over the preceding spans of ``load_seq`` values, then within each span.
        """
        readings = readings.withColumn("span", expr(f"load_seq div {self._span}"))
        # Stored high-water marks have a null span, so they sort first.
        span_maxima = _aggregate_high_water_marks(
            readings.unionByName(high_water_marks, allowMissingColumns=True),
            *_COUNTER_KEY,
            "span",
        )
        preceding_spans = (
            Window.partitionBy(*_COUNTER_KEY)
            .orderBy("span")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_maxima = span_maxima.select(
            *_COUNTER_KEY,
            "span",
            F.max("raw_value").over(preceding_spans).alias("carried"),
            F.max("reached_at").over(preceding_spans).alias("last_alert"),
        )

        preceding_rows = (
            Window.partitionBy(*_COUNTER_KEY, "span")
            .orderBy("load_seq")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        out_of_order_error = raise_error(
            format_string(
                "load_seq %d arrived after the alert at %d", "load_seq", "last_alert"
            )
        )
        running_max = greatest(
            F.max("raw_value").over(preceding_rows), "carried", lit(0)
        )
        previous_high = when(
            col("load_seq") < col("last_alert"), out_of_order_error
        ).otherwise(running_max)
        joined = readings.join(
            prior_maxima.hint("merge"), [*_COUNTER_KEY, "span"]
        ).withColumn("previous_high", previous_high)
        return joined.filter("raw_value > previous_high")


def _aggregate_high_water_marks(readings: DataFrame, *group_columns: str) -> DataFrame:
    return readings.groupBy(*group_columns).agg(
        *(F.max(name).alias(name) for name in ("raw_value", "reached_at"))
    )
