"""File-level validation: each input unit is accepted or rejected as a whole.

A unit is one CSV file or one CSV member of an archive, consisting of a header and its data records.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    format_string,
    lit,
    struct,
    when,
)

from platterwatch.operators.headers import LAYOUT_COLUMNS, with_layout
from platterwatch.workspace import spread

log = logging.getLogger(__name__)

VALID = "sound"
UNREADABLE = "unreadable"
MALFORMED = "malformed"
EMPTY = "empty"
BAD_HEADER = "bad_header"

# Records are joined to their header in stripes of this many rows, so a large unit does not skew one task.
STRIPE_ROWS = 10_000


def unit_status_columns(
    read_error: Column, is_malformed: Column, record_count: Column, bad_name: Column
) -> list[Column]:
    """Return a unit's ``status``, set by the first failing check, and a human-readable ``reason``."""
    checks = [
        (read_error.isNotNull(), UNREADABLE, read_error),
        (
            is_malformed,
            MALFORMED,
            lit("a record has a stray quote or not as many cells as the header"),
        ),
        (record_count == 0, EMPTY, lit("there is no data record")),
        (
            bad_name.isNotNull(),
            BAD_HEADER,
            format_string("column '%s' is blank, repeated or unknown", bad_name),
        ),
    ]
    return [
        coalesce(
            *(when(condition, status) for condition, status, _ in checks), lit(VALID)
        ).alias("status"),
        coalesce(*(when(condition, reason) for condition, _, reason in checks)).alias(
            "reason"
        ),
    ]


def validate_units(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Validate units that are already parsed into cells.

    Takes headers (``unit_id``, ``header_names``) and records (``unit_id``, ``row_no``, ``cells``).
    Returns each unit's layout, ``status``, ``reason``, ``records`` and ``first_ragged_row``.
    Only counts per unit and record width are shuffled, never the cells themselves.
    """
    layouts_df = with_layout(spread(headers))
    width_counts_df = records.groupBy(
        "unit_id", coalesce(array_size("cells"), lit(0)).alias("width")
    ).agg(count("*").alias("records"), F.min("row_no").alias("first_row"))
    unit_stats_df = width_counts_df.groupBy("unit_id").agg(
        F.sum("records").alias("records"),
        collect_list(struct("width", "first_row")).alias("widths"),
    )
    first_ragged_row = expr(
        "array_min(filter(widths, seen -> seen.width != size(column_nos)).first_row)"
    )
    units = layouts_df.join(unit_stats_df, "unit_id", "left").select(
        *layouts_df.columns,
        coalesce("records", lit(0)).alias("records"),
        first_ragged_row.alias("first_ragged_row"),
    )
    no_read_error = lit(None).cast("string")
    return units.select(
        "*",
        *unit_status_columns(
            no_read_error,
            col("first_ragged_row").isNotNull(),
            col("records"),
            col("bad_name"),
        ),
    )


def filter_valid_records(units: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records of units that passed ``validate_units``, each joined to its unit's layout."""
    striped_df = records.withColumn("stripe", expr(f"row_no div {STRIPE_ROWS}"))
    layouts_df = units.filter(col("status") == VALID).select("unit_id", *LAYOUT_COLUMNS)
    stripe_layouts_df = (
        striped_df.select("unit_id", "stripe").distinct().join(layouts_df, "unit_id")
    )
    return striped_df.join(stripe_layouts_df.hint("merge"), ["unit_id", "stripe"]).drop(
        "stripe"
    )


def get_accepted_records(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records of valid units, for callers that do not need the validation results."""
    return filter_valid_records(validate_units(headers, records), records)


def write_rejects(units: DataFrame, location: str) -> None:
    """Write invalid units and their rejection reasons to a new table, and log its location if there are any."""
    observation = Observation()
    rejected_df = units.filter(col("status") != VALID).drop(*LAYOUT_COLUMNS)
    rejected_df.observe(observation, count("*").alias("units")).write.parquet(location)
    if rejected_count := observation.get["units"]:
        log.warning(
            "Rejected %d files or archive members; the reasons are in %s",
            rejected_count,
            location,
        )
