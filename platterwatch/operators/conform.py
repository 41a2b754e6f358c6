"""Conform records of any layout to packed drive table rows: map columns, clean, check required fields and cast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from platterwatch.functions.cells import (
    clean_cell_array,
    is_not_blank,
    has_only_digits,
    strip_whitespace,
    parse_exact_integer,
)
from platterwatch.operators.headers import LAYOUT_COLUMNS
from platterwatch.schema import LEADING_COLUMNS, REQUIRED_COLUMNS, SQL_TYPES

_LEADING_INTEGER_COLUMNS = [
    name for name in LEADING_COLUMNS if SQL_TYPES[name] != "string"
]


def clean_cells(records: DataFrame) -> DataFrame:
    """Trim each element of ``cells``, convert blanks to null, and add ``cells_trimmed`` and ``cells_null`` counts."""
    cleaned_sql = clean_cell_array("coalesce(cells, array())")
    return records.selectExpr(
        "* EXCEPT (cells)", "cells AS written", f"{cleaned_sql} AS cells"
    ).selectExpr(
        "* EXCEPT (written)",
        "size(filter(cells, (cell, i) -> coalesce(cell, '') != written[i])) AS cells_trimmed",
        "size(cells) - size(array_compact(cells)) AS cells_null",
    )


def bind_cells(records: DataFrame) -> DataFrame:
    """Map each record's ``cells`` to table columns using its layout, returning packed rows of cleaned strings."""
    indexed_df = records.selectExpr(
        "*",
        "transform(leading_at, i -> get(cells, i)) AS leading_cells",
        f"filter(smart_at, i -> {is_not_blank('cells[i]')}) AS filled_at",
    )
    mapped_df = indexed_df.selectExpr(
        f"* EXCEPT (cells, leading_cells, filled_at, {', '.join(LAYOUT_COLUMNS)})",
        f"{clean_cell_array('leading_cells')} AS leading_cells",
        "transform(filled_at, i -> column_nos[i]) AS smart_nos",
        "transform(filled_at, i -> cells[i]) AS written",
    )
    return mapped_df.selectExpr(
        "* EXCEPT (leading_cells, written)",
        *(
            f"leading_cells[{index}] AS {name}"
            for index, name in enumerate(LEADING_COLUMNS)
        ),
        f"if({has_only_digits('written')}, written, transform(written, cell -> {strip_whitespace('cell')})) AS smart_values",
    )


def is_complete() -> Column:
    """Return whether a packed record has all required fields.

    Evaluate this before casting, so that a non-numeric value does not count as missing.
    """
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def separate_incomplete(
    packed_df: DataFrame, location: str
) -> tuple[DataFrame, DataFrame]:
    """Write packed records partitioned by completeness in one pass, and return the complete and incomplete records.

    Both results include ``is_complete`` and ``missing_fields``, a comma-separated list of missing required fields.
    """
    missing_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in REQUIRED_COLUMNS)
    )
    flagged_df = packed_df.withColumns(
        {"missing_fields": missing_fields, "is_complete": is_complete()}
    )
    flagged_df.write.partitionBy("is_complete").parquet(location)
    written_df = packed_df.sparkSession.read.schema(flagged_df.schema).parquet(location)
    return written_df.filter("is_complete"), written_df.filter("NOT is_complete")


def coerce_types(packed_df: DataFrame) -> DataFrame:
    """Cast the integer columns of packed rows. Invalid values become null and are counted in ``cells_uncastable``."""
    smart_cast_sql = f"""
        if({has_only_digits("smart_values")},
           try_cast(smart_values AS ARRAY<BIGINT>),
           transform(smart_values, cell -> {parse_exact_integer("cell")}))"""
    parsed_df = packed_df.selectExpr(
        "*",
        f"transform(array({', '.join(_LEADING_INTEGER_COLUMNS)}), cell -> {parse_exact_integer('cell')}) AS leading_numbers",
        f"{smart_cast_sql} AS numbers",
    ).selectExpr("*", "array_compact(numbers) AS kept")

    cast_exprs = {
        name: f"try_cast(leading_numbers[{i}] AS {SQL_TYPES[name]})"
        for i, name in enumerate(_LEADING_INTEGER_COLUMNS)
    }
    failed_casts_sql = " + ".join(
        f"int({name} IS NOT NULL AND {expr} IS NULL)"
        for name, expr in cast_exprs.items()
    )
    cast_exprs["smart_values"] = "kept"
    cast_exprs[
        "smart_nos"
    ] = """
        if(size(kept) = size(numbers), smart_nos, filter(smart_nos, (n, i) -> numbers[i] IS NOT NULL))"""
    return parsed_df.selectExpr(
        *(f"{cast_exprs.get(name, name)} AS {name}" for name in packed_df.columns),
        f"size(numbers) - size(kept) + {failed_casts_sql} AS cells_uncastable",
    )


def to_typed_records(records: DataFrame) -> DataFrame:
    """Map, clean and cast records, computing ``is_complete`` before the cast."""
    return coerce_types(bind_cells(records).withColumn("is_complete", is_complete()))
