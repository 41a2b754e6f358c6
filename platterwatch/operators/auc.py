"""Exact area under the ROC curve, computed without a cross join or a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

# Score buckets are merged this many bits at a time, so no window partition exceeds 2^17 rows.
DIGIT_BITS = 16


def compute_roc_auc(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str],
    score_bits: int = 64,
) -> DataFrame:
    """Return ``positives``, ``negatives`` and ``auc`` (the fraction of correctly ranked pairs) per group.

    Labels must be boolean, and scores integers with an absolute value below 2^``score_bits``. Ties count as half.
    Positive-negative pairs are counted as in a merge sort: starting from counts per distinct score, adjacent
    buckets are merged into wider ones, and at each merge a bucket's positives outrank all negatives in lower buckets.
    """
    buckets_df = df.groupBy(
        *group_cols, col(score_col).cast("bigint").alias("prefix")
    ).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    buckets_df = buckets_df.withColumn("wins", expr("5e-1 * positives * negatives"))
    preceding_window = (
        Window.partitionBy(*group_cols, "wider")
        .orderBy("prefix")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0)).cast(
        "double"
    )
    merge_aggs = [
        expr("sum(positives) AS positives"),
        expr("sum(negatives) AS negatives"),
        expr("sum(wins + positives * beaten) AS wins"),
    ]
    for _ in range(0, score_bits, DIGIT_BITS):
        # Unlike a bit shift, division truncates toward zero, so negative and positive scores end up in one bucket.
        buckets_df = buckets_df.withColumn(
            "wider", expr(f"prefix div {2**DIGIT_BITS}")
        ).withColumn("beaten", negatives_below)
        buckets_df = (
            buckets_df.groupBy(*group_cols, "wider")
            .agg(*merge_aggs)
            .withColumnRenamed("wider", "prefix")
        )
    return buckets_df.selectExpr(
        *group_cols,
        "positives",
        "negatives",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )
