"""Queries that fit models to the ``drive_stats`` table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platterwatch.models import (
    anomaly,
    cox,
    days_to_failure,
    failure_risk,
    health_groups,
    risk_factors,
    shrinkage,
    weibull,
)
from platterwatch.sources.tables import drive_stats, populated_drive_stats
from platterwatch.workspace import new_output_location

# Default test period for backtests, which train on the data before it.
TEST_FROM = date(2024, 3, 1)
TEST_TO = date(2024, 5, 31)


def weibull_life_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull lifetime distribution per drive model. Its shape distinguishes early failures from wear-out."""
    return weibull.fit_weibull(drive_stats(spark, data_dir))


def cox_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hazard ratios for a drive's initial age, temperature and reallocated sectors."""
    return cox.estimate_hazard_ratios(drive_stats(spark, data_dir))


def model_vault_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate the effects of drive model and vault on the failure rate."""
    return risk_factors.fit_model_and_vault_factors(drive_stats(spark, data_dir))


def shrunk_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink failure rates toward the fleet rate to stabilize estimates for drive models with little data."""
    return shrinkage.compute_shrunk_rates(drive_stats(spark, data_dir))


def predict_failure(
    spark: SparkSession,
    data_dir: str,
    first_day: date = TEST_FROM,
    last_day: date = TEST_TO,
) -> DataFrame:
    """Train a model to predict failure within 30 days of a report, and backtest it on later months."""
    return failure_risk.backtest(
        drive_stats(spark, data_dir),
        first_day,
        last_day,
        new_output_location(spark, "model_quality"),
    )


def predict_days_to_failure(
    spark: SparkSession, data_dir: str, first_day: date = TEST_FROM
) -> DataFrame:
    """Train a days-to-failure model for drives with warnings, and backtest it on drives that failed later."""
    return days_to_failure.backtest(drive_stats(spark, data_dir), first_day)


def cluster_drive_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drives into five groups by their error counters to identify common degradation patterns."""
    return health_groups.assign_health_groups(drive_stats(spark, data_dir))


def smart_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drives by how anomalous their latest report is for their model, across all SMART attributes."""
    return anomaly.compute_anomaly_scores(populated_drive_stats(spark, data_dir))
