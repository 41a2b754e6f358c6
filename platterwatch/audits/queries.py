"""Data quality reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.audits import deliveries, history
from platterwatch.operators.dedup import deduplicate_keep_first
from platterwatch.plans.load import read_typed
from platterwatch.sources import tables
from platterwatch.sources.archives import list_units
from platterwatch.sources.delivery import LOAD_ORDER
from platterwatch.sources.discovery import find_sources, path_sort_key
from platterwatch.sources.tree import restore_source_files
from platterwatch.workspace import Workspace


def rows_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drives that kept reporting after failing, which inflates drive days and can double-count failures."""
    return history.rows_after_failure(tables.drive_stats(spark, data_dir))


def serial_model_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial numbers with more than one model name, whose history is split or duplicated."""
    return history.serial_model_conflicts(tables.drive_stats(spark, data_dir))


def model_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models stored under several spellings, and their combined failure rate."""
    return history.find_model_name_variants(tables.drive_stats(spark, data_dir))


def date_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed dates and the duplicate drive days they cause."""
    return history.find_malformed_dates(tables.drive_stats(spark, data_dir))


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with no rows or unusually low row counts, which need a backfill."""
    return history.find_incomplete_days(tables.drive_stats(spark, data_dir))


def store_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's implausible capacities, failure flags, temperatures and SMART values."""
    return history.count_implausible_values(
        tables.populated_drive_stats(spark, data_dir)
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each column appears in delivered files, its completeness, and whether it is in the table schema."""
    return deliveries.detect_header_drift(
        tables.unit_headers(spark, data_dir), tables.unit_records(spark, data_dir)
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files and archive members that duplicate an earlier one, so that senders can stop sending them."""
    workspace = Workspace(spark, "repeats")
    return deliveries.find_duplicate_units(
        find_sources(restore_source_files(spark, data_dir), workspace), workspace
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed rows that differ from the row retained for their key and that a load silently drops."""
    return deliveries.find_ignored_corrections(
        tables.incoming_stats(spark, data_dir), tables.drive_stats(spark, data_dir)
    )


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored history with the delivered files by date, without loading them."""
    workspace = Workspace(spark, "reconciliation")
    sources_df = find_sources(restore_source_files(spark, data_dir), workspace)
    records_df = read_typed(list_units(sources_df, path_sort_key()), workspace).records
    delivered_df = workspace.stage(
        deduplicate_keep_first(records_df.filter("is_complete"), *LOAD_ORDER),
        "delivered",
    )
    return deliveries.reconcile(
        delivered_df, tables.populated_drive_stats(spark, data_dir)
    )
