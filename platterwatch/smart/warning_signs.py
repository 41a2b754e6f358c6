"""Evaluate the five warning attributes as failure predictors: warning rates, lead times and false alarms."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, expr

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.rates import is_failure
from platterwatch.functions.smart import (
    WARNING_ATTRIBUTES,
    WARNING_COLUMNS,
    raw,
    raw_readings,
    warns,
)
from platterwatch.operators.lives import (
    compute_lifetimes,
    filter_failed_drives,
    with_lifetime_end,
)
from platterwatch.operators.ordering import with_running_total
from platterwatch.schema import DRIVE_KEY

THRESHOLDS = (1, 2, 5, 10, 20, 50, 100)


def compute_warning_rates(df: DataFrame) -> DataFrame:
    """Count failed and surviving drives by the combination of warnings at their first failure or last report."""
    bits = {
        attribute_no: 1 << index
        for index, attribute_no in enumerate(WARNING_ATTRIBUTES)
    }
    mask = expr(
        " + ".join(
            f"if({raw(attribute_no)} > 0, {bit}, 0)"
            for attribute_no, bit in bits.items()
        )
    ).alias("mask")
    last_mask = expr(
        "coalesce(min_by(mask, if(failure = 1, day, NULL)), max_by(mask, day)) AS mask"
    )
    mask_counts_df = (
        compute_lifetimes(select_dated_rows(df, *DRIVE_KEY, "failure", mask), last_mask)
        .groupBy("mask")
        .agg(
            expr("count_if(failed) AS failed_drives"),
            expr("count_if(NOT failed) AS other_drives"),
        )
    )
    labels_sql = ", ".join(
        f"if(mask & {bit} > 0, '{attribute_no}', NULL)"
        for attribute_no, bit in bits.items()
    )
    # The unpartitioned windows are safe because there are at most 32 combinations.
    return mask_counts_df.selectExpr(
        f"if(mask = 0, 'none', concat_ws('+', {labels_sql})) AS warning_set",
        "failed_drives",
        "other_drives",
        "try_divide(failed_drives, sum(failed_drives) OVER ()) AS share_of_failed",
        "try_divide(other_drives, sum(other_drives) OVER ()) AS share_of_others",
    )


def compute_lead_times(df: DataFrame) -> DataFrame:
    """Return each failed drive's first warning date and attribute, lead time and number of warning days."""
    lowest_attribute = coalesce(
        *(
            expr(f"if({raw(attribute_no)} > 0, {attribute_no}, NULL)")
            for attribute_no in WARNING_ATTRIBUTES
        )
    )
    events_df = select_dated_rows(
        df.filter(warns() | is_failure()),
        *DRIVE_KEY,
        "failure",
        lowest_attribute.alias("attribute_no"),
    )
    until_failure_df = with_lifetime_end(events_df).filter("day <= failed_day")
    warning_day_sql = "if(attribute_no IS NOT NULL, day, NULL)"
    return until_failure_df.groupBy(*DRIVE_KEY, "failed_day").agg(
        expr(f"min({warning_day_sql}) AS first_warning_day"),
        expr(f"datediff(failed_day, min({warning_day_sql})) AS lead_days"),
        expr(f"min_by(attribute_no, {warning_day_sql}) AS first_attribute"),
        count("attribute_no").alias("warning_days"),
    )


def profile_before_failure(df: DataFrame, max_days: int = 60) -> DataFrame:
    """Compute the share of positive values and exact quantiles per warning attribute and day before first failure."""
    failed_df = filter_failed_drives(df, *WARNING_COLUMNS).withColumn(
        "days_before", datediff("failed_day", "day")
    )
    readings_df = raw_readings(
        failed_df.filter(col("days_before").between(0, max_days)),
        WARNING_ATTRIBUTES,
        "days_before",
    )
    group_columns = ["attribute_no", "days_before"]
    value_counts_df = readings_df.groupBy(*group_columns, "raw_value").agg(
        count("*").alias("drives")
    )
    cumulative_df = with_running_total(
        value_counts_df,
        "up_to",
        col("drives"),
        ["raw_value"],
        within=group_columns,
        total_name="total",
    )
    return cumulative_df.groupBy(*group_columns).agg(
        F.sum("drives").alias("drives"),
        expr("sum(if(raw_value > 0, drives, 0)) / sum(drives) AS positive_share"),
        expr("min(if(2 * up_to >= total, raw_value, NULL)) AS raw_median"),
        expr("min(if(10 * up_to >= 9 * total, raw_value, NULL)) AS raw_p90"),
    )


def backtest_thresholds(
    df: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Backtest rules that replace a drive once a warning attribute reaches a threshold.

    A rule flags a drive if it first fires before the last day of the drive's lifetime, so a single
    aggregation of the first trigger date per rule is enough to evaluate all rules.
    """
    rules = list(product(WARNING_ATTRIBUTES, thresholds))
    trigger_exprs = (
        f"struct({attribute_no} AS attribute_no, {threshold} AS threshold, "
        f"min(if({raw(attribute_no)} >= {threshold}, day, NULL)) AS fired_day)"
        for attribute_no, threshold in rules
    )
    lifetimes_df = compute_lifetimes(
        select_dated_rows(df, *DRIVE_KEY, "failure", *WARNING_COLUMNS),
        expr(f"array({', '.join(trigger_exprs)}) AS rules"),
    )
    outcome_counts_df = (
        lifetimes_df.selectExpr("failed", "end_day", "inline(rules)")
        .groupBy("attribute_no", "threshold")
        .agg(
            expr("count_if(failed AND fired_day < end_day) AS caught"),
            expr("count_if(NOT failed AND fired_day < end_day) AS false_alarms"),
            expr("count_if(failed AND (fired_day < end_day) IS NOT TRUE) AS missed"),
        )
    )
    all_rules_df = df.sparkSession.sql(
        f"VALUES {', '.join(map(str, rules))} AS rules (attribute_no, threshold)"
    )
    return (
        all_rules_df.join(outcome_counts_df, ["attribute_no", "threshold"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(caught, caught + false_alarms) AS rule_precision",
            "try_divide(caught, caught + missed) AS rule_recall",
        )
    )
