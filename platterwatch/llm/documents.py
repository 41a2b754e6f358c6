"""Helpers for selecting document text and joining results back to the source rows.

Ids may be null or duplicated, so documents are identified by the composite ``DOC_KEY``: the id and a text hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

DOC_KEY = ["doc_id", "text_key"]


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full sanitized ``text`` of every row."""
    return select_keyed_texts(docs).drop("text_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and the full sanitized ``text`` of every row."""
    return docs.select(*doc_key_columns(), sanitize_text().alias("text"))


def doc_key_columns() -> list[Column]:
    return [col("doc_id").cast("long"), xxhash64("text").alias("text_key")]


def doc_join_condition(results_df: DataFrame, docs: DataFrame) -> Column:
    """Build the null-safe condition for joining results keyed by ``DOC_KEY`` to their documents."""
    return docs["doc_id"].eqNullSafe(results_df["doc_id"]) & (
        xxhash64(docs["text"]) == results_df["text_key"]
    )


def dedup_order(*extra_cols: str) -> Column:
    """Return the sort key that picks which duplicate to keep: smallest id (nulls last), then text hash."""
    return struct(isnull("doc_id").alias("unnamed"), *DOC_KEY, *extra_cols)
