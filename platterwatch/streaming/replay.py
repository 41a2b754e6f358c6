"""Replay a recorded feed through a streaming job to backfill data or test restart recovery."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from platterwatch.session import setting
from platterwatch.streaming.job import StreamJob
from platterwatch.workspace import new_output_location


def split_into_batches(df: DataFrame, order: str, waves: int) -> list[DataFrame]:
    """Split all rows into roughly equal batches by consecutive ranges of a non-null numeric or timestamp column."""
    quantiles = ", ".join(str(i / waves) for i in range(waves))
    # Collect the bounds as strings so they round-trip through Python without precision loss or time zone shifts.
    bounds = df.select(
        expr(
            f"CAST(approx_percentile({order}, array({quantiles}), 100) AS ARRAY<STRING>)"
        )
    ).first()[0]
    exceeds_bound = [
        col(order) > lit(bound).cast(df.schema[order].dataType)
        for bound in (bounds or [])[1:]
    ]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise([lit(True), *exceeds_bound, lit(False)])
    ]


def replay(
    feed_df: DataFrame,
    job_factory: Callable[[SparkSession, str], StreamJob],
    order: str = "arrived_at",
    waves: int = 2,
) -> DataFrame:
    """Write a feed to a new input directory in batches, restarting the job from its checkpoint after each one."""
    spark = feed_df.sparkSession
    input_dir = new_output_location(spark, "inbox")
    job_dir = new_output_location(spark, "job")
    # The state store has one partition per shuffle partition and commits each in every micro-batch, even if empty.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, feed_df.rdd.getNumPartitions()
    )
    for batch_df in split_into_batches(feed_df, order, waves):
        batch_df.write.mode("append").parquet(input_dir)
        job = job_factory(spark, job_dir)
        with setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)):
            job.catch_up(input_dir)
    return job.result()
