"""Ranks and running totals over groups too large for one task.

A window function sorts each group in a single task. Here the rows are range-partitioned instead;
each partition is summed independently and offset by the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from platterwatch.workspace import checkpoint


def with_running_total(
    df: DataFrame,
    output_column: str,
    value: Column,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    total_name: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, and the group total if ``total_name`` is given.

    ``order_by`` must be unique within a group, and the ``within`` columns must not be null.
    """
    # Range boundaries are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned_df = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*within)
    offset = F.sum("range_total").over(group_window.orderBy("range_no")) - col(
        "range_total"
    )
    total_columns = (
        {total_name: F.sum("range_total").over(group_window)} if total_name else {}
    )
    offsets_df = partitioned_df.groupBy(*within, "range_no").agg(
        F.sum(value).alias("range_total")
    )
    offsets_df = offsets_df.withColumns({"carried": offset, **total_columns})

    cumulative_window = (
        Window.partitionBy(*within, "range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = (col("carried") + F.sum(value).over(cumulative_window)).alias(
        output_column
    )
    # The join and the window share one shuffle, and the build side has only one row per group and range.
    return partitioned_df.join(
        offsets_df.hint("shuffle_hash"), [*within, "range_no"]
    ).select(*df.columns, running_total, *total_columns)


def with_rank(df: DataFrame, output_column: str, *order_by: str | Column) -> DataFrame:
    """Add a consecutive global row number starting at 1. ``order_by`` must be unique."""
    return with_running_total(df, output_column, lit(1), order_by)
