"""Checks for data quality issues in the stored history that distort drive days and failure counts."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    greatest,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
)

from platterwatch.functions.capacity import usual_capacity
from platterwatch.functions.days import (
    parse_calendar_day,
    select_dated_rows,
    fill_missing_days,
)
from platterwatch.functions.rates import (
    annualized_failure_rate,
    is_failure,
    with_annualized_failure_rate,
)
from platterwatch.functions.smart import celsius, get_smart_columns
from platterwatch.operators.dedup import find_candidate_matches
from platterwatch.operators.joins import checkpoint_with_join_hint
from platterwatch.operators.lives import filter_failed_drives
from platterwatch.reliability.rates import model_exposure
from platterwatch.schema import DRIVE_KEY, KEY
from platterwatch.workspace import checkpoint

_MONTH_DAY_YEAR_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def rows_after_failure(df: DataFrame) -> DataFrame:
    """Find drives that kept reporting after their first failure, with counts of later rows and failures."""
    post_failure_df = filter_failed_drives(df, "failure").where("day > failed_day")
    return post_failure_df.groupBy(*DRIVE_KEY, "failed_day").agg(
        count("*").alias("later_rows"),
        count_if(is_failure()).alias("later_failures"),
        F.max("day").alias("last_day"),
    )


def serial_model_conflicts(df: DataFrame) -> DataFrame:
    """Find serial numbers stored under multiple models, and count the dates on which those models overlap.

    Conflicts are detected on the distinct drives, and only the conflicting drives' rows are compared by date.
    """
    # Drives and keys are unique, so each partition of either window has at most one row per model.
    drives_df = (
        df.select(*DRIVE_KEY)
        .distinct()
        .withColumn("models", count("*").over(Window.partitionBy("serial_number")))
    )
    conflicts_df = df.select(*KEY).join(
        checkpoint_with_join_hint(drives_df.where("models > 1")), DRIVE_KEY
    )
    is_shared = count("*").over(Window.partitionBy("serial_number", "date")) > 1
    return (
        conflicts_df.withColumn("is_shared", is_shared)
        .groupBy("serial_number", "model", "models")
        .agg(
            count("*").alias("drive_days"), count_if("is_shared").alias("shared_dates")
        )
    )


def find_model_name_variants(df: DataFrame) -> DataFrame:
    """Find model names that differ only in case, whitespace, invisible characters or Unicode normalization form.

    Such variants split a model's history. Each is returned with the most frequent spelling and the combined failure rate.
    """

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    normalized_name = normalize_nfc(lower(regexp_replace("model", r"[\p{Z}\p{C}]", "")))
    name_window = Window.partitionBy("plain_name")
    variants_df = (
        with_annualized_failure_rate(model_exposure(df))
        .withColumn("plain_name", normalized_name)
        .select(
            "model",
            first("model")
            .over(name_window.orderBy(desc("drive_days"), "model"))
            .alias("usual_name"),
            count("*").over(name_window).alias("spellings"),
            "drive_days",
            "failures",
            "annual_failure_rate",
            annualized_failure_rate(
                F.sum("failures").over(name_window),
                F.sum("drive_days").over(name_window),
            ).alias("merged_rate"),
        )
    )
    return variants_df.where("spellings > 1")


def find_malformed_dates(df: DataFrame) -> DataFrame:
    """Find malformed date strings, with the intended date (if any) and the number of rows also stored under it."""
    year_first_date = regexp_replace("date", _MONTH_DAY_YEAR_PATTERN, "20$3-$1-$2")
    padded_date = regexp_replace(year_first_date, r"-([0-9])\b", "-0$1")
    malformed_df = df.where(parse_calendar_day().isNull()).select(
        col("date").alias("written"), padded_date.alias("date"), *DRIVE_KEY
    )
    malformed_df = checkpoint(
        malformed_df.withColumn("meant_day", parse_calendar_day())
    )

    corrected_df = malformed_df.where("meant_day IS NOT NULL")
    duplicates_df = corrected_df.join(
        find_candidate_matches(df.select(*KEY), corrected_df), KEY, "left_semi"
    )
    flagged_df = malformed_df.selectExpr(
        "written", "meant_day", "false AS is_twin"
    ).union(duplicates_df.selectExpr("written", "meant_day", "true"))
    return flagged_df.groupBy(col("written").alias("date"), "meant_day").agg(
        expr("count_if(NOT is_twin) AS row_count"),
        expr("count_if(is_twin) AS double_counted"),
    )


def find_incomplete_days(df: DataFrame, window_days: int = 3) -> DataFrame:
    """Find calendar days with no rows, or with under half the highest daily row count within ``window_days`` days."""
    daily_counts_df = fill_missing_days(
        select_dated_rows(df).groupBy("day").agg(count("*").alias("row_count"))
    )
    day_window = Window.orderBy("day")
    preceding_window = day_window.rowsBetween(-window_days, -1)
    following_window = day_window.rowsBetween(1, window_days)
    baseline_count = greatest(
        F.max("row_count").over(preceding_window),
        F.max("row_count").over(following_window),
        lit(0),
    )
    return (
        daily_counts_df.withColumn("usual_rows", baseline_count)
        .where("row_count = 0 OR 2 * row_count < usual_rows")
        .selectExpr(
            "day AS report_day",
            "row_count",
            "usual_rows",
            "if(row_count = 0, 'missing', 'thin') AS finding",
        )
    )


def count_implausible_values(df: DataFrame) -> DataFrame:
    """Return each model's most common capacity and its row count for each kind of implausible value."""
    if "smart_194_raw" not in df.columns:
        df = df.withColumn("smart_194_raw", lit(None).cast("bigint"))
    min_smart_value = expr(f"array_min(array({', '.join(get_smart_columns(df))}))")
    checks = {
        "no_capacity": expr("(capacity_bytes > 0) IS NOT TRUE"),
        "odd_failure": expr("(failure IN (0, 1)) IS NOT TRUE"),
        "odd_temperature": col("smart_194_raw").isNotNull() & celsius().isNull(),
        "no_smart": col("lowest_cell").isNull(),
        "negative_smart": col("lowest_cell") < 0,
    }
    capacity_counts_df = (
        df.withColumn("lowest_cell", min_smart_value)
        .groupBy("model", "capacity_bytes")
        .agg(
            count("*").alias("drive_days"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
    )
    model_counts_df = capacity_counts_df.groupBy("model").agg(
        usual_capacity().alias("usual"),
        *(F.sum(name).alias(name) for name in ("drive_days", *checks)),
    )
    return model_counts_df.selectExpr(
        "model",
        "usual.capacity_bytes AS usual_capacity",
        "drive_days",
        "no_capacity",
        "drive_days - no_capacity - coalesce(usual.drive_days, 0) AS odd_capacity",
        "odd_failure",
        "odd_temperature",
        "no_smart",
        "negative_smart",
    )
