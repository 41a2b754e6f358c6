"""Jobs that inspect the files in a data folder's ``source_files`` table without loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from platterwatch.operators.ordering import with_rank
from platterwatch.sources.discovery import find_sources, path_sort_key
from platterwatch.sources.scans import scan_text, union_layouts
from platterwatch.sources.tree import restore_source_files
from platterwatch.workspace import Workspace, new_output_location

_RECORD_TEXT_COLUMNS = ["row_no", "date", "serial_number", "model", "cells"]


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files and ZIP archives under the roots, ranked in load order."""
    sources = find_sources(
        restore_source_files(spark, data_dir), Workspace(spark, "listing")
    )
    return with_rank(
        sources.select("file_path", "root_no", "kind", "size_bytes"),
        "file_rank",
        path_sort_key(),
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read standalone CSV files as text, using each file's own header, with lineage columns on every record."""
    return _scan(spark, data_dir, "csv").select("file_path", *_RECORD_TEXT_COLUMNS)


def scan_zip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV members of ZIP archives as text without extracting them, skipping corrupt ones."""
    return _scan(spark, data_dir, "zip").select(
        "file_path", "member_no", "member_name", *_RECORD_TEXT_COLUMNS
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all files and archive members across layouts and return selected columns with their load rank."""
    workspace = Workspace(spark, "union")
    records = union_layouts(
        find_sources(restore_source_files(spark, data_dir), workspace), workspace
    )
    power_on_hours = (
        "smart_9_raw"
        if "smart_9_raw" in records.columns
        else expr("string(NULL) AS smart_9_raw")
    )
    lineage_columns = ["file_path", "member_no", "row_no", "load_rank"]
    return records.select(
        *lineage_columns,
        "date",
        "serial_number",
        "model",
        "failure",
        "datacenter",
        power_on_hours,
        "filled_cells"
    )


def _scan(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    workspace = Workspace(spark, "scan")
    sources = find_sources(restore_source_files(spark, data_dir), workspace).filter(
        col("kind") == kind
    )
    return scan_text(sources, workspace, new_output_location(spark, "rejects"))
