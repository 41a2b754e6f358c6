"""Deduplication by key: the first row for each key is kept intact, and stored rows are never overwritten."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from platterwatch.functions.cells import text_literal
from platterwatch.functions.days import parse_calendar_day, to_year_month
from platterwatch.operators.joins import (
    UNKNOWN_SIZE,
    SizeBound,
    with_join_hint,
    join_skewed,
    row_bytes,
    checkpoint_with_size,
)
from platterwatch.schema import KEY

# Skip pruning and match against the whole table when a batch has more distinct date strings than this.
MAX_LISTED_DATES = 10_000
# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_HASHES = 2_000_000


def deduplicate_keep_first(rows: DataFrame, *load_order: str) -> DataFrame:
    """Return the first row in load order for each key.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key
    regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*KEY).orderBy(*load_order))
    return rows.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")


def exclude_stored_keys(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the batch rows whose key is not already stored. Duplicates of a new key are all kept.

    Usually few keys match, so they are broadcast and the batch is not shuffled. Otherwise the batch is
    salted and each stored key is replicated to its salt values, so duplicates of a key do not skew one task.
    """
    candidates_df, _ = _prune_stored_rows(stored_df, batch_df)
    return join_skewed(
        batch_df,
        *checkpoint_with_size(candidates_df.select(*KEY)),
        KEY,
        batch_df.columns,
        "left_anti",
    ).selectExpr(*batch_df.columns)


def deduplicate_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, *load_order: str
) -> DataFrame:
    """Return the rows to insert: the first row in load order for each key that is not already stored."""
    stored_keys_df = find_candidate_matches(stored_df, batch_df).select(*KEY)
    return (
        deduplicate_keep_first(batch_df, *load_order)
        .join(stored_keys_df, KEY, "left_anti")
        .selectExpr(*batch_df.columns)
    )


def find_candidate_matches(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return a superset of the stored rows that match a batch key, with a broadcast hint if known to be small.

    The result's size can be bounded from the batch keys only when all non-key columns are fixed-width.
    """
    candidates_df, key_size = _prune_stored_rows(stored_df, batch_df)
    non_key_types = [
        field.dataType for field in stored_df.schema if field.name not in KEY
    ]
    has_variable_width = any(
        isinstance(data_type, StringType | BinaryType | ArrayType | StructType)
        for data_type in non_key_types
    )
    return with_join_hint(
        candidates_df,
        SizeBound(
            key_size.rows,
            (
                math.inf
                if has_variable_width
                else key_size.bytes + 8 * len(non_key_types) * key_size.rows
            ),
        ),
    )


def _prune_stored_rows(
    stored_df: DataFrame, batch_df: DataFrame
) -> tuple[DataFrame, SizeBound]:
    """Return the stored rows that may match the batch, without shuffling them, and a size bound for the matching keys.

    Rows are filtered to the batch's dates, with partition pruning if the table has a ``month``
    column. That alone saves little when a few late-arriving rows cover every historical date. So on
    the dates with the fewest batch rows, as many as fit the broadcast limit, stored rows are also
    semi-joined to the hashes of the batch keys.
    """
    key_bytes = F.sum(row_bytes(batch_df.select(*KEY))).alias("key_bytes")
    date_stats_df = batch_df.groupBy("date").agg(count("*").alias("size"), key_bytes)
    date_stats_df = date_stats_df.withColumn(
        "month", to_year_month(parse_calendar_day())
    )
    date_stats = (
        date_stats_df.orderBy("size", "date").limit(MAX_LISTED_DATES + 1).collect()
    )
    if len(date_stats) > MAX_LISTED_DATES:
        return stored_df, UNKNOWN_SIZE
    if "month" in stored_df.columns:
        stored_df = stored_df.filter(
            col("month").isin(sorted({row.month for row in date_stats}))
        )

    dates = [row.date for row in date_stats]
    row_counts = [row.size for row in date_stats]
    num_sparse_dates = sum(
        total <= MAX_BROADCAST_HASHES for total in accumulate(row_counts)
    )
    is_dense_date = _date_in(dates[num_sparse_dates:])
    key_hashes_df = batch_df.filter(~is_dense_date).select(
        xxhash64(*KEY).alias("key_hash")
    )
    sparse_dates_df = stored_df.filter(_date_in(dates[:num_sparse_dates]))
    hash_matches_df = sparse_dates_df.join(
        broadcast(key_hashes_df), xxhash64(*KEY) == col("key_hash"), "left_semi"
    )
    return stored_df.filter(is_dense_date).union(hash_matches_df), SizeBound(
        sum(row_counts), sum(row.key_bytes for row in date_stats)
    )


def _date_in(texts: list[str]) -> Column:
    return (
        expr(f"date IN ({', '.join(map(text_literal, texts))})")
        if texts
        else lit(False)
    )
