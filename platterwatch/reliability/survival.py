"""Survival analysis with right-censoring for drives that were removed or are still running.

Daily rows are aggregated into drive lifetimes, then into counts per model and duration. All later
steps have at most one row per model and calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    product,
    sequence,
    try_divide,
    when,
)

from platterwatch.functions.days import select_dated_rows
from platterwatch.operators.joins import checkpoint_with_join_hint
from platterwatch.operators.lives import compute_lifetimes
from platterwatch.schema import DRIVE_KEY
from platterwatch.workspace import checkpoint


def life_table(df: DataFrame) -> DataFrame:
    """Count ``at_risk``, ``failed`` and ``censored`` lifetimes per model and observed duration."""
    events_df = (
        compute_lifetimes(select_dated_rows(df, *DRIVE_KEY, "failure"))
        .groupBy("model", "duration_days")
        .agg(
            expr("count_if(failed) AS failed"), expr("count_if(NOT failed) AS censored")
        )
    )
    at_risk_window = Window.partitionBy("model").orderBy(desc("duration_days"))
    at_risk = F.sum(col("failed") + col("censored")).over(at_risk_window)
    return events_df.select(
        "model", "duration_days", at_risk.alias("at_risk"), "failed", "censored"
    )


def kaplan_meier(df: DataFrame) -> DataFrame:
    """Return the life table with ``survival``, the estimated probability of surviving past each duration."""
    cumulative_window = Window.partitionBy("model").orderBy("duration_days")
    return life_table(df).withColumn(
        "survival", product(expr("1 - failed / at_risk")).over(cumulative_window)
    )


def log_rank(df: DataFrame) -> DataFrame:
    """Run a log-rank test for each model against the rest of the fleet.

    Only failure times (durations with at least one failure) contribute, so these are indexed and the rest skipped.
    """
    life_table_df = checkpoint(life_table(df))
    # At most one row per calendar day, so a single-partition window is safe.
    durations_df = life_table_df.groupBy("duration_days").agg(
        F.sum("failed").alias("failed")
    )
    failure_index = count_if(col("failed") > 0).over(Window.orderBy("duration_days"))
    life_table_df = life_table_df.join(
        checkpoint_with_join_hint(
            durations_df.select("duration_days", failure_index.alias("reached"))
        ),
        "duration_days",
    )
    # A row's at-risk count applies to every failure time since the model's previous life table row.
    prev_index = lag("reached", default=0).over(
        Window.partitionBy("model").orderBy("duration_days")
    )
    life_table_df = life_table_df.withColumn(
        "covered",
        when(col("reached") > prev_index, sequence(prev_index + 1, "reached")),
    )
    risk_sets_df = life_table_df.withColumn(
        "failure_no", explode("covered")
    ).selectExpr(
        "model",
        "failure_no",
        "at_risk",
        "if(failure_no = reached, failed, 0) AS failed",
    )
    fleet_window = Window.partitionBy("failure_no")
    fleet_at_risk = F.sum("at_risk").over(fleet_window)
    fleet_failed = F.sum("failed").over(fleet_window)
    risk_share = col("at_risk") / fleet_at_risk
    tie_correction = coalesce(
        try_divide(fleet_at_risk - fleet_failed, fleet_at_risk - 1), lit(0.0)
    )
    terms_df = risk_sets_df.select(
        "model",
        col("failed").alias("observed"),
        (fleet_failed * risk_share).alias("expected"),
        (fleet_failed * risk_share * (1 - risk_share) * tie_correction).alias(
            "score_variance"
        ),
    )
    padded_terms_df = terms_df.union(
        life_table_df.selectExpr("model", "0L", "0e0", "0e0")
    )
    models_df = padded_terms_df.groupBy("model").agg(
        *(F.sum(name).alias(name) for name in terms_df.columns[1:])
    )
    return models_df.withColumn(
        "chi_square", expr("try_divide(pow(observed - expected, 2), score_variance)")
    )
