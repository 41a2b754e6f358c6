"""Fleet operations reports over the ``drive_stats`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.fleet import placement, service, sketches, vaults
from platterwatch.sources.tables import drive_stats
from platterwatch.workspace import new_output_location


def drive_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each drive's lifetime in one row, with an outcome of failed, active or removed."""
    return service.compute_drive_lifetimes(drive_stats(spark, data_dir))


def fleet_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet size, turnover and raw capacity for every calendar day."""
    return service.compute_daily_census(drive_stats(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps between each drive's reports, which are missing from its drive days."""
    return service.find_reporting_gaps(drive_stats(spark, data_dir))


def spare_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the spares needed per datacenter and model for 90 days, at a 95% service level."""
    return service.forecast_spare_demand(drive_stats(spark, data_dir))


def approx_drive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per model and month, and use them to estimate distinct drives at four grains."""
    sketches_df = sketches.write_drive_sketches(
        drive_stats(spark, data_dir), new_output_location(spark, "drive_sketches")
    )
    return sketches.estimate_distinct_drives(sketches_df)


def placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse daily locations into the periods that each drive spent in each slot."""
    return placement.build_placement_history(drive_stats(spark, data_dir))


def slot_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure time to repair: which drive replaced each failed drive, and when."""
    return placement.slot_replacements(drive_stats(spark, data_dir))


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each drive's predecessors and their failures, to find failure-prone slots."""
    return placement.replacement_chains(drive_stats(spark, data_dir))


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of failures within a vault, which put its redundancy at risk."""
    return vaults.failure_bursts(drive_stats(spark, data_dir))


def overheating_drives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drives at least 10 degrees above their vault's daily median temperature."""
    return vaults.overheating_drives(drive_stats(spark, data_dir))
