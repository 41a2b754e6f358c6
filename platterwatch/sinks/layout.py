"""Partitioning and file layout for the Parquet store.

The store is partitioned by month because raw dates are arbitrary strings and may not be valid directory names.
Within a month, each file holds a short date range sorted by key, so readers can also skip files by date.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_prepend,
    broadcast,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    expr,
    lit,
    nullif,
    unix_date,
)

from platterwatch.functions.days import parse_calendar_day, to_year_month
from platterwatch.operators.packing import PACKED_COLUMNS, is_wide, unpack
from platterwatch.schema import COLUMNS, KEY

# Split small loads only enough to use the available cores; cap tasks in large loads so they can sort in memory.
MIN_TASK_ROWS = 5_000
MAX_TASK_ROWS = 3_000_000
# Each cell takes at least 8 bytes during a sort, even if it is null.
MAX_TASK_CELLS = 24_000_000

_NULL_DAY_NO = -(2**31)
_DAY_RANGE_SCHEMA = pa.schema(
    dict.fromkeys(["day_no", "day_start", "day_size"], pa.int64())
)


def repartition_for_write(rows: DataFrame) -> DataFrame:
    """Add ``month`` to staged rows and split them into sorted, evenly sized partitions of consecutive days."""
    day_counts = dict(rows.groupBy(_day_no()).count().collect())
    return (
        _partition_by_day_range(rows, day_counts, KEY, len(rows.columns))
        .drop("task_no")
        .sortWithinPartitions("month", *KEY)
    )


def repartition_selected_rows(
    packed_df: DataFrame, selected_df: DataFrame
) -> list[DataFrame]:
    """Repartition the staged, packed rows that match ``selected_df`` on key, ``wide`` and any tie-breaker columns.

    The selected keys are unioned with the rows and matched during the sort that the write already requires, so the
    data is shuffled only once, and only for days with a selected row. Returns one DataFrame each for narrow and wide
    rows, where present, unpacked to the columns they may populate.
    """
    day_counts, populated_cols = _collect_width_stats(packed_df, selected_df)
    tiebreaker_cols = [
        name for name in selected_df.columns if name not in (*KEY, "wide")
    ]
    match_window = Window.partitionBy("month", *KEY, *tiebreaker_cols, "task_no")

    def repartition_subset(wide: bool) -> DataFrame:
        union_df = (
            packed_df.select("*", is_wide())
            .unionByName(selected_df, allowMissingColumns=True)
            .filter(col("wide") == wide)
        )
        partitioned_df = _partition_by_day_range(
            union_df,
            day_counts[wide],
            selected_df.columns,
            len(union_df.columns) + len(populated_cols[wide]),
        )
        flagged_df = partitioned_df.withColumn("met", count("*").over(match_window) > 1)
        matched_df = flagged_df.filter("met AND smart_nos IS NOT NULL").select(
            *PACKED_COLUMNS, "month"
        )
        return unpack(
            matched_df.sortWithinPartitions("month", *KEY), populated_cols[wide]
        )

    return list(map(repartition_subset, day_counts))


def _collect_width_stats(
    packed_df: DataFrame, selected_df: DataFrame
) -> tuple[dict[bool, dict[int, int]], dict[bool, set[str]]]:
    """Return row counts for days with a selected row, and populated column names, both keyed by ``wide``."""
    layouts_df = packed_df.groupBy("date", "smart_nos").agg(count("*").alias("size"))
    # Column position 0 is a sentinel for the whole row, and is the only position counted per day.
    positions = explode(array_prepend("smart_nos", 0)).alias("no")
    exploded_df = layouts_df.select(
        is_wide(), positions, _day_no(), "size", lit(0).alias("chosen")
    )
    union_df = exploded_df.union(
        selected_df.select("wide", lit(0), _day_no(), lit(0), lit(1))
    )
    totals_df = union_df.groupBy("wide", "no", expr("if(no = 0, day_no, 0)")).sum(
        "size", "chosen"
    )
    day_counts = defaultdict(dict)
    populated_cols = defaultdict(set)
    for wide, position, day_no, row_count, selected_count in totals_df.collect():
        if position:
            populated_cols[wide].add(COLUMNS[position - 1])
        elif selected_count:
            day_counts[wide][day_no] = row_count
    return day_counts, populated_cols


def _partition_by_day_range(
    rows: DataFrame,
    day_counts: Mapping[int, int],
    hash_cols: Sequence[str],
    cells_per_row: int,
) -> DataFrame:
    """Filter to the given days, add ``month`` and partition by ``task_no``, allowing up to ``cells_per_row`` per row.

    Each day gets a contiguous offset range sized by its row count, and a hash of ``hash_cols`` assigns each row an
    offset in that range, so large days span many tasks. Range partitioning is equivalent but reads every column twice.
    """
    spark = rows.sparkSession
    # At most one row per calendar day, so this is safe to collect and to broadcast.
    sorted_counts = dict(sorted(day_counts.items()))
    *offsets, total_rows = accumulate(sorted_counts.values(), initial=0)
    day_ranges = pa.table(
        [list(sorted_counts), offsets, list(sorted_counts.values())],
        schema=_DAY_RANGE_SCHEMA,
    )

    rows_per_core = max(
        math.ceil(total_rows / spark.sparkContext.defaultParallelism), MIN_TASK_ROWS
    )
    rows_per_task = min(rows_per_core, MAX_TASK_ROWS, MAX_TASK_CELLS // cells_per_row)
    task_no = expr(
        f"int((day_start + pmod(xxhash64({', '.join(hash_cols)}), day_size)) div {rows_per_task})"
    )
    joined_df = rows.select("*", _day_no()).join(
        broadcast(spark.createDataFrame(day_ranges)), "day_no"
    )
    partitioned_df = joined_df.withColumn("task_no", task_no).repartitionById(
        max(math.ceil(total_rows / rows_per_task), 1), "task_no"
    )
    month = to_year_month(
        date_from_unix_date(nullif("day_no", lit(_NULL_DAY_NO)).cast("int"))
    )
    return partitioned_df.withColumn("month", month).drop(*_DAY_RANGE_SCHEMA.names)


def _day_no() -> Column:
    return (
        coalesce(unix_date(parse_calendar_day()), lit(_NULL_DAY_NO))
        .cast("bigint")
        .alias("day_no")
    )
