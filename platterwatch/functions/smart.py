"""Expressions over SMART columns.

Most of the 510 SMART columns are empty in any real fleet. Functions that span all of them use the
columns present in the DataFrame and treat the rest as null, so callers can prune the empty ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from platterwatch.schema import ATTRIBUTES, SMART_COLUMNS

# Reallocated sectors, uncorrectable errors, timeouts, pending sectors and offline errors.
WARNING_ATTRIBUTES = (5, 187, 188, 197, 198)


def raw(attribute: int) -> str:
    """Return the name of an attribute's raw column."""
    return f"smart_{attribute}_raw"


WARNING_COLUMNS = [raw(attribute) for attribute in WARNING_ATTRIBUTES]


def get_smart_columns(rows: DataFrame) -> list[str]:
    """Return the SMART columns present in the DataFrame, in table schema order."""
    present_cols = set(rows.columns)
    return [name for name in SMART_COLUMNS if name in present_cols]


def get_raw_attributes(rows: DataFrame) -> list[int]:
    """Return the attributes whose raw column is present in the DataFrame."""
    present_cols = set(rows.columns)
    return [attribute for attribute in ATTRIBUTES if raw(attribute) in present_cols]


def warning_count() -> Column:
    """Count the warning attributes that are above 0."""
    return expr(" + ".join(f"if({name} > 0, 1, 0)" for name in WARNING_COLUMNS))


def warns() -> Column:
    """Check whether any warning attribute is above 0. Never returns null."""
    return warning_count() > 0


def celsius() -> Column:
    """Return the drive temperature, or null if outside the plausible range of 1 to 99 degrees Celsius."""
    return expr("if(smart_194_raw BETWEEN 1 AND 99, smart_194_raw, NULL)")


def power_on_hours() -> Column:
    """Return the drive's power-on hours, or null if outside the plausible range of 0 to 1,000,000."""
    return expr("if(smart_9_raw BETWEEN 0 AND 1000000, smart_9_raw, NULL)")


def raw_readings(rows: DataFrame, attributes: Sequence[int], *keep: str) -> DataFrame:
    """Unpivot to one row per non-null raw value, with the ``keep`` columns, ``attribute_no`` and ``raw_value``."""
    # Exploding a plain array is twice as fast as stack or unpivot.
    raw_cols_sql = ", ".join(map(raw, attributes)) or "bigint(NULL)"
    attribute_ids_sql = ", ".join(map(str, attributes)) or "0"
    exploded_df = rows.selectExpr(
        *keep, f"posexplode(array({raw_cols_sql})) AS (place, raw_value)"
    )
    readings_df = exploded_df.selectExpr(
        *keep, f"array({attribute_ids_sql})[place] AS attribute_no", "raw_value"
    )
    return readings_df.filter("raw_value IS NOT NULL")
