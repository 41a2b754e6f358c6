"""Approximate distinct drive counts from stored HyperLogLog sketches, without rescanning the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    xxhash64,
)

from platterwatch.functions.days import select_dated_rows
from platterwatch.schema import DRIVE_KEY

# 2^14 buckets: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def write_drive_sketches(df: DataFrame, location: str) -> DataFrame:
    """Write a HyperLogLog sketch of the drives and the exact drive days per model and month, and return that table."""
    # Pre-aggregating per drive uses whole-stage codegen and reduces the sketch input about 30x.
    drive_month_groups = select_dated_rows(df, *DRIVE_KEY).groupBy(
        "model",
        trunc("day", "month").alias("month_start"),
        xxhash64(*DRIVE_KEY).alias("drive"),
    )
    sketches_df = (
        drive_month_groups.count()
        .groupBy("model", "month_start")
        .agg(
            F.sum("count").alias("drive_days"),
            hll_sketch_agg("drive", SKETCH_BITS).alias("drives"),
        )
    )
    sketches_df.write.parquet(location)
    return df.sparkSession.read.schema(sketches_df.schema).parquet(location)


def estimate_distinct_drives(sketches_df: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct drives per model and month, per model, per month and fleet-wide."""
    grain = expr(
        "elt(int(grouping_id()) + 1, 'model_month', 'model', 'month', 'fleet') AS grain"
    )
    estimate = hll_sketch_estimate(hll_union_agg("drives")).alias("drives_estimate")
    cube_df = sketches_df.cube("model", "month_start").agg(
        grain, F.sum("drive_days").alias("drive_days"), estimate
    )
    return cube_df.select(
        "grain", "model", "month_start", "drive_days", "drives_estimate"
    )
