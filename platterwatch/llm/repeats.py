"""Find and count duplicates in a large set of mostly unique hashes, using only DataFrame functions.

Shuffling and grouping one row per hash would cost far more than the hash's eight bytes. Instead, hashes are split
into **shards** and shuffled as arrays, each packed into one integer: its leading bits, followed by its position.
Equal hashes are adjacent in a shard's sorted array. Only hot hashes are counted row by row, across all tasks.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    get,
    inline,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from platterwatch.llm.tables import stage
from platterwatch.session import settings
from platterwatch.workspace import Workspace

SHARD_HASHES = 1 << 16
# A hash with at least this many occurrences is hot (``frequent``). Must be a power of two.
HOT_HASH_THRESHOLD = 64
# Limits collisions: the space of hash prefixes is at least 2**8 times the number of hashes in a shard.
_SPARE_BITS = 8

# Write options for the source table of the hashes, so that it can be read in small splits.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.block.row.count.limit": "20000",
}


def repeat_detection_conf(
    spark: SparkSession, tasks: int
) -> AbstractContextManager[None]:
    """Return a context manager that configures Spark to run ``repeats`` with the given number of tasks."""
    conf = {
        # Each task aggregates its split's hashes in memory, one array per shard, without sorting its rows.
        "spark.sql.files.minPartitionNum": str(tasks),
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Without whole-stage codegen, a shard's array is copied once for each of its items.
        "spark.sql.codegen.wholeStage": "true",
    }
    return settings(spark, conf)


def repeats(hashes: DataFrame, count: float, place_bits: int) -> DataFrame:
    """Find duplicates among roughly ``count`` rows, each a ``hash`` and a unique ``place`` below ``2**place_bits``.

    Returns each duplicate's ``place``, plus the ``count`` and the ``first`` and ``last`` place of its hash. Hot hashes
    get an id in ``frequent`` instead of these statistics. There are no false negatives, but two hashes may
    occasionally collide, in which case all their occurrences are treated as one hash.
    """
    num_shards = (
        math.ceil(count / min(SHARD_HASHES, 2 ** (64 - place_bits - _SPARE_BITS))) or 1
    )
    return _find_duplicate_items(
        _shard_hashes(hashes, count, num_shards, place_bits), place_bits
    )


def with_hot_hash_counts(workspace: Workspace, repeats_df: DataFrame) -> DataFrame:
    """Fill in ``count``, ``first`` and ``last`` for the hot hashes in the materialised output of ``repeats``."""
    hot_df = repeats_df.filter("frequent IS NOT NULL").select("frequent", "place")
    hot_stats = hot_df.groupBy("frequent").agg(
        F.count("*").alias("count"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    hot_with_stats = hot_df.join(
        stage(workspace, hot_stats, "frequent").lookup(), "frequent"
    )
    return (
        repeats_df.filter("frequent IS NULL")
        .unionByName(hot_with_stats)
        .drop("frequent")
    )


def _has_same_hash(item: Column, other: Column, place_bits: int) -> Column:
    return shiftright(item, place_bits).eqNullSafe(shiftright(other, place_bits))


def _shard_hashes(
    hashes: DataFrame, count: float, num_shards: int, place_bits: int
) -> DataFrame:
    """Group hashes into sorted ``items`` per ``shard``. Extra rows flagged ``surplus`` contain only hot hashes."""
    packed = hashes.select(
        spark_partition_id().alias("source"),
        pmod(F.hash("hash"), lit(num_shards)).alias("shard"),
        col("hash").bitwiseAND(-1 << place_bits).bitwiseOR(col("place")).alias("item"),
    )
    chunks = packed.groupBy("source", "shard").agg(collect_list("item").alias("items"))

    def make_chunk(source: Column, items: Column) -> Column:
        return struct(source.alias("source"), items.alias("items"))

    def split_surplus(items: Column) -> Column:
        def is_surplus(item: Column, index: Column) -> Column:
            return _has_same_hash(
                item, get(items, index - HOT_HASH_THRESHOLD), place_bits
            )

        capped = F.filter(items, lambda item, index: ~is_surplus(item, index))
        return array(
            make_chunk(lit(-1), capped),
            make_chunk(col("source"), F.filter(items, is_surplus)),
        )

    # A very hot hash skews its chunks. Those send the shard only enough occurrences to identify the hash as hot.
    is_skewed = (
        size("items")
        > 2 * count / num_shards / (hashes.rdd.getNumPartitions() or 1)
        + HOT_HASH_THRESHOLD
    )
    split = transform(array(sort_array("items")), split_surplus)[0]
    unsplit = array(make_chunk(lit(-1), col("items")))
    routed = chunks.select("shard", inline(when(is_skewed, split).otherwise(unsplit)))
    merged = routed.groupBy("source", "shard").agg(
        sort_array(flatten(collect_list("items"))).alias("items")
    )
    return merged.selectExpr("shard", "source >= 0 AS surplus", "items")


def _find_duplicate_items(sharded: DataFrame, place_bits: int) -> DataFrame:
    """Return each duplicate item's ``place`` with its hash's statistics or, for a hot hash, its ``frequent`` id."""

    def same_hash_at(index: Column) -> Column:
        return _has_same_hash(col("item"), get("items", index), place_bits)

    def place_at(index_col: str) -> Column:
        return get("items", index_col).bitwiseAND((1 << place_bits) - 1)

    exploded = sharded.select("*", posexplode_outer("items").alias("at", "item"))
    duplicates = exploded.filter(
        col("surplus") | same_hash_at(col("at") - 1) | same_hash_at(col("at") + 1)
    )
    low = high = col("at")
    # Binary search for both ends of the run of equal hashes. The search covers the whole run unless the hash is hot.
    for step in (
        HOT_HASH_THRESHOLD >> shift
        for shift in range(1, HOT_HASH_THRESHOLD.bit_length())
    ):
        duplicates = duplicates.withColumns(
            {
                "low": when(same_hash_at(low - step), low - step).otherwise(low),
                "high": when(same_hash_at(high + step), high + step).otherwise(high),
            }
        )
        low, high = col("low"), col("high")
    is_rare = ~col("surplus") & (high - low + 1 < HOT_HASH_THRESHOLD)
    stats = {
        "count": high - low + 1,
        "first": place_at("low"),
        "last": place_at("high"),
    }
    return duplicates.select(
        place_at("at").alias("place"),
        *(when(is_rare, stat).alias(name) for name, stat in stats.items()),
        when(~is_rare, xxhash64("shard", shiftright("item", place_bits))).alias(
            "frequent"
        ),
    )
