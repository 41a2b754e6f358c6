"""Drive lifetimes: from a drive's first day to its first failure, or to its last day if it never failed.

Drives sometimes keep reporting after a failure; those rows fall outside the lifetime. A drive has at most
one row per calendar day, so grouping by drive is not skewed, regardless of table size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.rates import is_failure
from platterwatch.operators.joins import checkpoint_with_join_hint
from platterwatch.schema import DRIVE_KEY


def first_failure_day() -> Column:
    """Return an aggregate for the earliest ``day`` with a failure, or null if there is none."""
    return F.min(when(is_failure(), col("day")))


def compute_lifetimes(dated_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``first_day``, ``last_day``, ``failed_day`` and any ``extra_aggs`` for each drive.

    Also derives ``end_day``, ``failed`` and ``duration_days``, which includes both the first and the end day.
    """
    drives_df = dated_df.groupBy(*DRIVE_KEY).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        first_failure_day().alias("failed_day"),
        *extra_aggs
    )
    return drives_df.selectExpr(
        "*",
        "coalesce(failed_day, last_day) AS end_day",
        "failed_day IS NOT NULL AS failed",
        "datediff(coalesce(failed_day, last_day), first_day) + 1 AS duration_days",
    )


def with_lifetime_end(dated_df: DataFrame) -> DataFrame:
    """Add the drive's ``failed_day`` and ``end_day`` to each dated row."""
    drive_window = Window.partitionBy(*DRIVE_KEY)
    failed_day = first_failure_day().over(drive_window)
    return dated_df.withColumns(
        {
            "failed_day": failed_day,
            "end_day": coalesce(failed_day, F.max("day").over(drive_window)),
        }
    )


def failed_drives(df: DataFrame) -> DataFrame:
    """Return each failed drive with its ``failed_day``, checkpointed and hinted for a join to the table.

    Failures are rare, so a separate scan with predicate pushdown is cheaper than a window.
    """
    return checkpoint_with_join_hint(
        select_dated_rows(df.filter("failure = 1"), *DRIVE_KEY)
        .groupBy(*DRIVE_KEY)
        .agg(F.min("day").alias("failed_day"))
    )


def filter_failed_drives(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the dated rows of failed drives, with ``failed_day`` added."""
    return select_dated_rows(df, *DRIVE_KEY, *columns).join(
        failed_drives(df), DRIVE_KEY
    )
