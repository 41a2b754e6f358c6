"""Reliability reports over the ``drive_stats`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.reliability import comparison, rates, survival
from platterwatch.sources.tables import brand_prefixes, drive_stats


def drive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days of service observed for each drive model."""
    return rates.drive_days(drive_stats(spark, data_dir))


def failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each drive model."""
    return rates.failures(drive_stats(spark, data_dir))


def failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's annualized failure rate (failures per 100 drive years)."""
    return rates.rates_by_model(drive_stats(spark, data_dir))


def failure_rates_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's quarterly and cumulative failure rates."""
    return rates.rates_by_quarter(drive_stats(spark, data_dir))


def failure_rates_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure rates by brand, identified by model name prefix."""
    return rates.rates_by_brand(
        drive_stats(spark, data_dir), brand_prefixes(spark, data_dir)
    )


def failure_rates_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the fleet's failure rate by datacenter, cluster, vault and pod."""
    return rates.rates_by_location(drive_stats(spark, data_dir))


def failure_rates_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's failure rate by power-on time."""
    return rates.rates_by_age(drive_stats(spark, data_dir))


def failure_rates_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure rates by mean drive temperature over the preceding 30 days."""
    return rates.rates_by_temperature(drive_stats(spark, data_dir))


def failure_rates_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track failure rates for each model's monthly deployment cohorts to identify bad batches."""
    return rates.rates_by_cohort(drive_stats(spark, data_dir))


def rolling_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's 90-day rolling failure rate by day."""
    return rates.rolling_rates(drive_stats(spark, data_dir))


def failure_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's failure rate with a 95% confidence interval."""
    return comparison.rate_confidence_intervals(drive_stats(spark, data_dir))


def best_models_by_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by reliability within each capacity to inform purchasing."""
    return comparison.rank_within_capacity(drive_stats(spark, data_dir))


def age_adjusted_failure_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's failures with the fleet's, controlling for drive age."""
    return comparison.age_adjusted_ratios(drive_stats(spark, data_dir))


def failure_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely change point in each model's failure rate."""
    return comparison.detect_rate_change_points(drive_stats(spark, data_dir))


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for each model."""
    return survival.kaplan_meier(drive_stats(spark, data_dir))


def survival_log_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each model's survival differs from the rest of the fleet using the log-rank test."""
    return survival.log_rank(drive_stats(spark, data_dir))
