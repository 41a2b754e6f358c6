"""SMART reports on the ``drive_stats`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.smart import profile, ranking, trends, warning_signs
from platterwatch.sources.tables import drive_stats, populated_drive_stats
from platterwatch.workspace import new_output_location


def smart_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sparse SMART columns and write a long table with one row per reading, for queries by attribute."""
    return profile.write_long_table(
        populated_drive_stats(spark, data_dir),
        new_output_location(spark, "smart_readings"),
    )


def smart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage and value range of the attributes each model reports."""
    return profile.coverage(populated_drive_stats(spark, data_dir))


def smart_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the health attributes to identify redundant ones."""
    return profile.compute_correlations(drive_stats(spark, data_dir))


def approx_smart_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per model and attribute as a baseline for alert thresholds."""
    return profile.approximate_quantiles(populated_drive_stats(spark, data_dir))


def smart_counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in lifetime counters, which indicate a reset, a refurbished drive or a bad reading."""
    return trends.find_counter_drops(drive_stats(spark, data_dir))


def smart_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 30-day health metrics for every drive day."""
    return trends.compute_rolling_trends(drive_stats(spark, data_dir))


def smart_warning_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warnings that failed and surviving drives showed in their last report."""
    return warning_signs.compute_warning_rates(drive_stats(spark, data_dir))


def smart_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time from the first SMART warning to each failure."""
    return warning_signs.compute_lead_times(drive_stats(spark, data_dir))


def smart_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the warning attributes over the 60 days before failure."""
    return warning_signs.profile_before_failure(drive_stats(spark, data_dir))


def smart_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 35 replacement rules, comparing detected failures with false alarms."""
    return warning_signs.backtest_thresholds(drive_stats(spark, data_dir))


def smart_attribute_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each attribute by its ROC AUC for predicting failure within 30 days."""
    return ranking.rank_attributes_by_auc(populated_drive_stats(spark, data_dir))
