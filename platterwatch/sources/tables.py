"""Readers for the Parquet tables of a data folder, each at ``<data_dir>/<name>.parquet``.

Schemas are explicit, so opening a table does not trigger a Spark job for schema inference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platterwatch import files
from platterwatch.functions.smart import raw
from platterwatch.schema import DRIVE_STATS, LEADING_COLUMNS, SQL_TYPES
from platterwatch.sources.sparse import drop_empty_columns

FEED_VALUE_COLUMNS = LEADING_COLUMNS + [
    raw(attribute) for attribute in (5, 9, 187, 188, 194, 197, 198)
]
FEED_SCHEMA = "load_seq bigint, arrived_at timestamp_ntz, " + ", ".join(
    f"{name} {SQL_TYPES[name]}" for name in FEED_VALUE_COLUMNS
)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        files.escape_glob(f"{data_dir}/{name}.parquet")
    )


def drive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fleet history: one row per drive and date, with all 521 columns."""
    return _read_table(spark, data_dir, "drive_stats", DRIVE_STATS)


def populated_drive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fleet history without its all-null SMART columns, for jobs that process every column."""
    return drop_empty_columns(drive_stats(spark, data_dir))


def incoming_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming feed: typed reports with unvalidated keys, sequenced by ``load_seq``."""
    return _read_table(spark, data_dir, "incoming_stats", FEED_SCHEMA)


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a delivery stored as a table: one row per file, with its binary content."""
    schema = (
        "file_path string, root_no int, modified_at timestamp_ntz, file_bytes binary"
    )
    return _read_table(spark, data_dir, "source_files", schema)


def unit_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headers of delivered files that are already split into cells."""
    return _read_table(
        spark,
        data_dir,
        "unit_headers",
        "unit_id bigint, source_name string, header_names array<string>",
    )


def unit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data records that correspond to ``unit_headers``."""
    return _read_table(
        spark,
        data_dir,
        "unit_records",
        "unit_id bigint, row_no bigint, cells array<string>",
    )


def brand_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the small, manually maintained lookup table that maps model name prefixes to brands."""
    return _read_table(
        spark, data_dir, "brand_prefixes", "model_prefix string, brand string"
    )
