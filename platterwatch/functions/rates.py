"""Expressions for failure counts and the annualized failure rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

DAYS_PER_YEAR = 365.0


def is_failure() -> Column:
    """Check whether ``failure`` is exactly 1. Never returns null."""
    return expr("failure <=> 1")


def exposure_count_aggs() -> list[Column]:
    """Return aggregates that count all rows as ``drive_days`` and failure rows as ``failures``."""
    return [count("*").alias("drive_days"), count_if(is_failure()).alias("failures")]


def exposure_sum_aggs() -> list[Column]:
    """Return aggregates that roll up ``drive_days`` and ``failures`` to a coarser grain."""
    return [
        F.sum("drive_days").alias("drive_days"),
        F.sum("failures").alias("failures"),
    ]


def annualized_failure_rate(failures: Column, drive_days: Column) -> Column:
    """Compute failures per 100 drive-years as an unrounded double."""
    return (failures * 100.0) / (drive_days / DAYS_PER_YEAR)


def with_annualized_failure_rate(counts_df: DataFrame) -> DataFrame:
    """Add an ``annual_failure_rate`` column computed from ``drive_days`` and ``failures``."""
    return counts_df.withColumn(
        "annual_failure_rate",
        annualized_failure_rate(col("failures"), col("drive_days")),
    )
