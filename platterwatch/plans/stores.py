"""Temporary stores for jobs that must not modify their data directory."""

from pyspark.sql import SparkSession

from platterwatch.sinks.store import Store
from platterwatch.sources.tables import populated_drive_stats
from platterwatch.workspace import new_output_location


def make_temp_store(spark: SparkSession) -> Store:
    """Return an uninitialized store at a new location in the shared directory."""
    return Store(spark, new_output_location(spark, "store"))


def create_history_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded with the data directory's ``drive_stats`` table."""
    store = make_temp_store(spark)
    store.import_history(populated_drive_stats(spark, data_dir))
    return store
