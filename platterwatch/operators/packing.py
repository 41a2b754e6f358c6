"""Packed rows: a sparse representation of the drive table that omits its hundreds of null cells.

A packed row has the eleven leading columns and two arrays in table order: ``smart_nos``, the column
numbers of its non-null SMART cells, and ``smart_values``. This lets one narrow query plan handle every
layout and keeps rows small in sorts and shuffles. A map would be equivalent, but Spark hashes every key
each time it builds one.
"""

from collections import defaultdict
from collections.abc import Collection
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer, size

from platterwatch.functions.smart import get_smart_columns
from platterwatch.operators.headers import TABLE_COLUMNS_EXPR
from platterwatch.schema import COLUMNS, LEADING_COLUMNS, SMART_COLUMNS

PACKED_COLUMNS = [*LEADING_COLUMNS, "smart_nos", "smart_values"]

# A row or file that populates more SMART columns than this is considered wide.
MAX_NARROW_CELLS = len(SMART_COLUMNS) // 2

_SMART_NOS = {
    name: number
    for number, name in enumerate(SMART_COLUMNS, start=len(LEADING_COLUMNS) + 1)
}


def pack(rows: DataFrame) -> DataFrame:
    """Pack the SMART columns present in ``rows`` into ``smart_nos`` and ``smart_values``."""
    smart_columns = get_smart_columns(rows)
    other_columns = [name for name in rows.columns if name not in _SMART_NOS]
    values_sql = f"array({', '.join(smart_columns) or 'bigint(NULL)'})"
    column_numbers_sql = (
        f"array({', '.join(str(_SMART_NOS[name]) for name in smart_columns) or 0})"
    )
    return rows.selectExpr(
        *other_columns,
        f"array_compact(zip_with({values_sql}, {column_numbers_sql}, (cell, n) -> if(cell IS NULL, NULL, n))) AS smart_nos",
        f"array_compact({values_sql}) AS smart_values",
    )


def unpack(packed: DataFrame, columns: Collection[str]) -> DataFrame:
    """Expand packed rows into the given SMART columns, appended in table order.

    The rows must not have values for any other SMART column.
    """
    selected_columns = [name for name in SMART_COLUMNS if name in columns]
    cell_exprs = (
        _unpack_by_lookup_sql(selected_columns)
        if len(selected_columns) <= MAX_NARROW_CELLS
        else [_unpack_by_padding_sql(selected_columns)]
    )
    return packed.selectExpr("* EXCEPT (smart_nos, smart_values)", *cell_exprs)


def smart_cell_sql(name: str) -> str:
    """Build SQL that looks up one SMART value in a packed row."""
    return f"get(smart_values, int(array_position(smart_nos, {_SMART_NOS[name]})) - 1)"


def is_wide() -> Column:
    """Return a ``wide`` column that flags packed rows with more than ``MAX_NARROW_CELLS`` SMART values."""
    return (size("smart_nos") > MAX_NARROW_CELLS).alias("wide")


def split_by_width(packed: DataFrame) -> list[tuple[DataFrame, set[str]]]:
    """Split staged, packed rows into narrow and wide subsets, each paired with its populated SMART columns.

    Empty subsets are omitted. Once unpacked, every column adds a per-row cost even when null, so a few
    rows that populate hundreds of columns must not widen the schema for all the others.
    """
    columns_by_width = defaultdict(set)
    for wide, column_number in (
        packed.select(is_wide(), explode_outer("smart_nos")).distinct().collect()
    ):
        columns_by_width[wide].update(
            [COLUMNS[column_number - 1]] if column_number else []
        )
    return [
        (packed.filter(is_wide() == wide), columns)
        for wide, columns in sorted(columns_by_width.items())
    ]


def align_schema(packed: DataFrame) -> DataFrame:
    """Expand staged, packed rows to the full 521-column schema, in table order. Missing values are null."""
    other_columns = packed.drop("smart_nos", "smart_values").columns
    typed_null_sql = f"CAST(NULL AS {packed.schema['smart_values'].dataType.elementType.simpleString()})"
    aligned_dfs = (
        unpack(subset_df, populated_columns).selectExpr(
            *other_columns,
            *(
                name if name in populated_columns else f"{typed_null_sql} AS {name}"
                for name in SMART_COLUMNS
            ),
        )
        for subset_df, populated_columns in split_by_width(packed) or [(packed, set())]
    )
    return reduce(DataFrame.union, aligned_dfs)


def format_smart_cells() -> Column:
    """Format a packed row's SMART cells as a compact string, such as ``smart_5_raw=8;smart_9_raw=120``."""
    name_sql = f"element_at({TABLE_COLUMNS_EXPR}, n)"
    return F.expr(
        f"concat_ws(';', zip_with(smart_nos, smart_values, (n, value) -> concat({name_sql}, '=', value)))"
    )


def smart_sum() -> Column:
    """Return the exact sum of the SMART values in a packed, typed row.

    A sum of 510 values below 2^54 cannot overflow 64 bits, so only rows with larger values use decimal arithmetic.
    """
    return F.expr(
        f"""
        if(array_max(smart_values) < {2**54} AND array_min(smart_values) > -{2**54},
           CAST(aggregate(smart_values, 0L, (total, value) -> total + value) AS DECIMAL(38, 0)),
           aggregate(smart_values, CAST(0 AS DECIMAL(38, 0)), (total, value) -> total + value))"""
    )


def _unpack_by_lookup_sql(columns: list[str]) -> list[str]:
    """Build one array lookup expression per column, which is fastest for narrow rows."""
    lookup_exprs = [smart_cell_sql(name) for name in columns]
    # Whole-stage codegen would put all lookups in one method, too large for the JVM to JIT-compile, and run ten
    # times slower. A lambda anywhere in the projection makes Spark generate many small methods instead.
    lookup_exprs[:1] = [
        f"transform(array({expr}), cell -> cell)[0]" for expr in lookup_exprs[:1]
    ]
    return [f"{expr} AS {name}" for expr, name in zip(lookup_exprs, columns)]


def _unpack_by_padding_sql(columns: list[str]) -> str:
    """Build SQL that unpacks a row in one pass, inserting a null before each value for every skipped column."""
    positions_sql = f"array({', '.join(map(str, accumulate((name in columns for name in COLUMNS), initial=0)))})"
    gap_size_sql = (
        f"{positions_sql}[n] - {positions_sql}[coalesce(get(smart_nos, i - 1), 0)] - 1"
    )
    padded_sql = f"flatten(transform(smart_nos, (n, i) -> concat(array_repeat(NULL, {gap_size_sql}), array(smart_values[i]))))"
    fields_sql = ", ".join(
        f"get(cells, {index}) AS {name}" for index, name in enumerate(columns)
    )
    return f"inline(transform(array({padded_sql}), cells -> struct({fields_sql})))"
