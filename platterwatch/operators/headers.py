"""Header parsing: map each cell position in a file to a table column."""

from pyspark.sql import DataFrame

from platterwatch.functions.cells import column_name
from platterwatch.schema import COLUMNS, LEADING_COLUMNS

# Computed once per header by `with_layout` and used to map a record's cells to table columns.
LAYOUT_COLUMNS = ["column_nos", "leading_at", "smart_at"]

# The table's column names as a SQL array. Spark constant-folds the split.
TABLE_COLUMNS_EXPR = f"split('{' '.join(COLUMNS)}', ' ')"


def with_column_names(headers: DataFrame) -> DataFrame:
    """Replace the raw ``header_names`` with normalized ``column_names``. A null header yields an empty array."""
    names_sql = (
        f"transform(coalesce(header_names, array()), name -> {column_name('name')})"
    )
    return headers.selectExpr("* EXCEPT (header_names)", f"{names_sql} AS column_names")


def with_layout(headers: DataFrame) -> DataFrame:
    """Replace ``header_names`` with the layout columns that map record cells to table columns.

    ``column_nos`` holds the table column number of each cell. ``leading_at`` holds the zero-based position
    of each leading column, or -1 if absent, and ``smart_at`` the positions of the SMART cells, in table order.
    ``bad_name`` is the first blank, duplicate or unknown column name, if any.
    """
    numbered_df = with_column_names(headers).selectExpr(
        "*",
        f"transform(column_names, name -> int(array_position({TABLE_COLUMNS_EXPR}, name))) AS column_nos",
    )
    is_invalid_sql = (
        "column_nos[i] = 0 OR array_position(column_nos, column_nos[i]) <= i"
    )
    sorted_positions_sql = "sort_array(transform(column_nos, (n, i) -> named_struct('n', n, 'position', i)))"
    return numbered_df.selectExpr(
        "* EXCEPT (column_names)",
        f"transform(sequence(1, {len(LEADING_COLUMNS)}), n -> int(array_position(column_nos, n)) - 1) AS leading_at",
        f"filter({sorted_positions_sql}, place -> place.n > {len(LEADING_COLUMNS)}).position AS smart_at",
        f"get(filter(column_names, (name, i) -> {is_invalid_sql}), 0) AS bad_name",
    )
