"""Register a store's table and views in the Spark catalog. Views are not materialized, so they reflect every load."""

import hashlib
import re

from pyspark.sql import SparkSession

from platterwatch import files
from platterwatch.schema import SQL_TYPES

_TABLE_PREFIX = "platterwatch_files_"

# Written in standard SQL for reuse in relational databases. `failure_rates` is equivalent to joining the other
# two views but scans the table once. Its literals are doubles because decimal division would lose precision.
RELIABILITY_VIEWS = {
    "drive_days": "SELECT {model}, count(*) AS drive_days FROM {table} GROUP BY {model}",
    "failures": "SELECT {model}, count(*) AS failures FROM {table} WHERE {failure} = 1 GROUP BY {model}",
    "failure_rates": """
        SELECT counts.*, (100e0 * failures) / (drive_days / 365e0) AS annual_failure_rate
        FROM (SELECT {model}, count(*) AS drive_days, count(CASE WHEN {failure} = 1 THEN 1 END) AS failures
              FROM {table} GROUP BY {model}) counts
        WHERE failures > 0
        ORDER BY {model}""",
}

# `drive_stats` exposes exactly the 521 schema columns; `drive_stats_by_month` adds `month` for partition pruning.
VIEWS = {
    "drive_stats": "SELECT * EXCEPT (month) FROM {table}",
    "drive_stats_by_month": "SELECT * FROM {table}",
    **RELIABILITY_VIEWS,
}


def quote_identifier(*parts: str) -> str:
    """Quote each part with backticks and join them into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def publish(
    spark: SparkSession, database: str, database_location: str, table_location: str
) -> None:
    """Register the external table and its partitions, and create any missing views. Idempotent."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {_quote_literal(database_location)}"
    )
    existing_names = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
        if not row.isTemporary
    }
    table_name = (
        _TABLE_PREFIX + hashlib.sha256(table_location.encode()).hexdigest()[:12]
    )
    qualified_name = quote_identifier(database, table_name)
    if table_name not in existing_names:
        _drop_published_objects(spark, database, existing_names)
        existing_names = set()
        columns_ddl = ", ".join(
            f"{column} {sql_type}" for column, sql_type in SQL_TYPES.items()
        )
        storage_ddl = f"USING parquet PARTITIONED BY (month int) LOCATION {_quote_literal(table_location)}"
        spark.sql(f"CREATE TABLE {qualified_name} ({columns_ddl}) {storage_ddl}")
    # Add partitions explicitly, because RECOVER PARTITIONS would list every file in every partition.
    partition_specs = [
        entry.base_name
        for entry in files.children(table_location)
        if re.fullmatch("month=[0-9]+", entry.base_name)
    ]
    spark.sql(
        f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {' '.join(f'PARTITION ({spec})' for spec in partition_specs)}"
    )
    for view, query in VIEWS.items():
        if view not in existing_names:
            definition = query.format(
                table=qualified_name, model="model", failure="failure"
            )
            spark.sql(f"CREATE VIEW {quote_identifier(database, view)} AS {definition}")


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _drop_published_objects(
    spark: SparkSession, database: str, existing_names: set[str]
) -> None:
    """Drop previously published views and tables. The tables are external, so their data files are retained."""
    for view in existing_names.intersection(VIEWS):
        spark.sql(f"DROP VIEW {quote_identifier(database, view)}")
    for table in existing_names:
        if table.startswith(_TABLE_PREFIX):
            spark.sql(f"DROP TABLE {quote_identifier(database, table)}")
