"""Rank drives by how far their SMART values deviate from the baseline for their drive model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, greatest, lit, stddev_pop

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.smart import raw, get_raw_attributes, raw_readings
from platterwatch.operators.joins import checkpoint_with_join_hint
from platterwatch.operators.ordering import with_rank
from platterwatch.schema import DRIVE_KEY

# Floor on the standard deviation. Without it, any change in a constant counter would have an unbounded z-score.
MIN_SPREAD = 0.1

# Counters span many orders of magnitude, so they are compared on a logarithmic scale.
_SIGNED_LOG_EXPR = "signum(raw_value) * log1p(abs(double(raw_value)))"


def compute_anomaly_scores(rows: DataFrame) -> DataFrame:
    """Score each drive's latest report against its model's full history, and rank all drives by score.

    A z-score is computed for each attribute in the report. ``anomaly_score`` is their root mean square,
    or 0 if the report has no attributes. ``top_attribute`` is the one with the largest absolute z-score.
    """
    attributes = get_raw_attributes(rows)
    baseline_df = raw_readings(rows, attributes, "model").selectExpr(
        "model", "attribute_no", f"{_SIGNED_LOG_EXPR} AS level"
    )
    baseline_df = baseline_df.groupBy("model", "attribute_no").agg(
        avg("level").alias("usual"),
        greatest(stddev_pop("level"), lit(MIN_SPREAD)).alias("spread"),
    )
    latest_df = _get_latest_reports(rows, list(map(raw, attributes)))

    # Placeholder attribute 0 has no baseline and so no z-score; it keeps drives without readings in the result.
    readings_df = raw_readings(
        latest_df.withColumn(raw(0), expr("0L")), [0, *attributes], *DRIVE_KEY, "day"
    )
    z_scores_df = readings_df.join(
        checkpoint_with_join_hint(baseline_df), ["model", "attribute_no"], "left"
    )
    z_scores_df = z_scores_df.withColumn(
        "z", expr(f"({_SIGNED_LOG_EXPR} - usual) / spread")
    )
    drives_df = z_scores_df.groupBy(*DRIVE_KEY, col("day").alias("last_day")).agg(
        expr("int(count(z)) AS attributes"),
        # Floating-point sums depend on summation order, so round to keep the ranking of tied drives stable.
        expr("round(coalesce(sqrt(avg(z * z)), 0), 9) AS anomaly_score"),
        expr(
            "max(if(z IS NULL, NULL, struct(abs(z), attribute_no, raw_value))) AS top"
        ),
    )
    scores_df = drives_df.selectExpr(
        "* EXCEPT (top)",
        "top.attribute_no AS top_attribute",
        "top.raw_value AS top_raw_value",
    )
    return with_rank(scores_df, "anomaly_rank", desc("anomaly_score"), *DRIVE_KEY)


def _get_latest_reports(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Return each drive's latest ``day`` and its numeric ``columns`` on that day, including nulls.

    A separate ``max_by`` per column allows a hash aggregate, so a task holds one row per drive and avoids a sort.
    """
    latest_aggs = (expr(f"max_by({name}, day) AS {name}") for name in columns)
    return (
        select_dated_rows(rows, *DRIVE_KEY, *columns)
        .groupBy(*DRIVE_KEY)
        .agg(*latest_aggs, F.max("day").alias("day"))
    )
