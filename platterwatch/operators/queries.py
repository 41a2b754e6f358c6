"""Individual load steps, each exposed as a standalone job over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from platterwatch.operators import conform, dedup, packing
from platterwatch.operators.headers import LAYOUT_COLUMNS
from platterwatch.operators.validation import (
    VALID,
    get_accepted_records,
    validate_units,
    write_rejects,
    filter_valid_records,
)
from platterwatch.schema import KEY, LEADING_COLUMNS, SMART_COLUMNS
from platterwatch.sources import tables
from platterwatch.workspace import Workspace, checkpoint, new_output_location, spread

_RECORD_KEY = ["unit_id", "row_no"]


def reject_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each unit, write the accepted records and rejected units, and return each unit's status."""
    records = tables.unit_records(spark, data_dir)
    units = Workspace(spark, "validation").stage(
        validate_units(tables.unit_headers(spark, data_dir), records), "units"
    )
    filter_valid_records(units, records).drop(*LAYOUT_COLUMNS).write.parquet(
        new_output_location(spark, "accepted")
    )
    write_rejects(units, new_output_location(spark, "rejects"))
    records_passed = when(col("status") == VALID, col("records")).otherwise(0)
    return units.select(
        "unit_id",
        "status",
        "records",
        "first_ragged_row",
        records_passed.alias("records_passed"),
    )


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from every cell of every record, and convert blank cells to null."""
    return conform.clean_cells(spread(tables.unit_records(spark, data_dir)))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records by whether they have all five required fields, and list the fields each one is missing."""
    packed_df = _read_packed_text(spark, data_dir)
    complete_df, incomplete_df = conform.separate_incomplete(
        packed_df, new_output_location(spark, "records")
    )
    return complete_df.union(incomplete_df).select(
        *_RECORD_KEY, "is_complete", "missing_fields"
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's integer columns without failing on invalid values, and count the failed casts."""
    return conform.coerce_types(_read_packed_text(spark, data_dir)).select(
        *_RECORD_KEY,
        "capacity_bytes",
        "failure",
        "is_legacy_format",
        size("smart_values").alias("smart_cells"),
        packing.smart_sum().alias("smart_sum"),
        "cells_uncastable",
    )


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align records with any column subset and order to the 521-column schema; format SMART cells as one string."""
    aligned_df = packing.align_schema(checkpoint(_read_packed_text(spark, data_dir)))
    name_value_pairs_sql = ", ".join(
        f"concat('{name}=', {name})" for name in SMART_COLUMNS
    )
    return aligned_df.selectExpr(
        *_RECORD_KEY,
        *LEADING_COLUMNS,
        f"concat_ws(';', array_compact(array({name_value_pairs_sql}))) AS smart",
    )


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the incoming rows by drive and date, keeping the first in load order."""
    return dedup.deduplicate_keep_first(
        tables.incoming_stats(spark, data_dir), "load_seq"
    )


def new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rows whose key is not yet in the history table."""
    return dedup.exclude_stored_keys(
        tables.incoming_stats(spark, data_dir),
        tables.drive_stats(spark, data_dir).select(*KEY),
    )


def _read_packed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    records = get_accepted_records(
        tables.unit_headers(spark, data_dir), tables.unit_records(spark, data_dir)
    )
    return conform.bind_cells(records)
