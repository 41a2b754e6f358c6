"""Daily SMART trends per drive. All windows are partitioned by drive key, so they share one shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, unix_date

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.smart import celsius, raw, warns
from platterwatch.schema import DRIVE_KEY

# Reallocated sectors, power-on hours, power cycles and uncorrectable errors should never decrease.
LIFETIME_COUNTERS = (5, 9, 12, 187)


def find_counter_drops(
    df: DataFrame, counters: Sequence[int] = LIFETIME_COUNTERS
) -> DataFrame:
    """Return readings lower than the drive's previous non-null reading, regardless of the gap between them."""
    preceding_window = (
        Window.partitionBy(*DRIVE_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_columns = {}
    for attribute_no in counters:
        lag_columns[f"value_{attribute_no}"] = expr(
            f"last({raw(attribute_no)}, true)"
        ).over(preceding_window)
        lag_columns[f"day_{attribute_no}"] = expr(
            f"max(if({raw(attribute_no)} IS NOT NULL, day, NULL))"
        ).over(preceding_window)
    lagged_df = select_dated_rows(df, *DRIVE_KEY, *map(raw, counters)).withColumns(
        lag_columns
    )
    drops_df = lagged_df.filter(
        " OR ".join(
            f"{raw(attribute_no)} < value_{attribute_no}" for attribute_no in counters
        )
    )
    stack_args = ", ".join(
        f"{attribute_no}, day, {raw(attribute_no)}, day_{attribute_no}, value_{attribute_no}"
        for attribute_no in counters
    )
    stack_sql = f"stack({len(counters)}, {stack_args}) AS (attribute_no, report_day, raw_value, previous_day, previous_value)"
    return drops_df.selectExpr(*DRIVE_KEY, stack_sql).filter(
        "raw_value < previous_value"
    )


def compute_rolling_trends(df: DataFrame) -> DataFrame:
    """Compute metrics over the trailing 7 and 30 calendar days for every drive day, with no lookahead."""
    drive_window = Window.partitionBy(*DRIVE_KEY).orderBy(unix_date("day"))
    window_7d = drive_window.rangeBetween(-6, 0)
    window_30d = drive_window.rangeBetween(-29, 0)
    readings_df = select_dated_rows(
        df,
        *DRIVE_KEY,
        expr("if(smart_5_raw >= 0, smart_5_raw, NULL) AS reallocated"),
        col("smart_197_raw").alias("pending"),
        celsius().alias("celsius"),
        warns().alias("warns"),
    )
    return readings_df.select(
        *DRIVE_KEY,
        col("day").alias("report_day"),
        (col("reallocated") - F.min("reallocated").over(window_7d)).alias(
            "reallocated_rise_7"
        ),
        F.max("pending").over(window_30d).alias("pending_max_30"),
        avg("celsius").over(window_7d).alias("celsius_mean_7"),
        count_if("warns").over(window_30d).cast("int").alias("warning_days_30"),
    )
