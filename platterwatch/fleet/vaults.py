"""Vault-level anomaly detection: failure bursts and overheating drives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, expr, lag, when

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.smart import celsius
from platterwatch.operators.joins import checkpoint_with_join_hint
from platterwatch.schema import DRIVE_KEY, KEY


def failure_bursts(df: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Sessionize each vault's failures into bursts of at least two drives, with gaps of at most ``max_gap_days``."""
    failures_df = select_dated_rows(
        df.filter("failure = 1 AND vault_id IS NOT NULL"),
        *DRIVE_KEY,
        "vault_id",
        "pod_id",
    )
    vault_window = Window.partitionBy("vault_id").orderBy("day")
    is_same_burst = datediff("day", lag("day").over(vault_window)) <= max_gap_days
    failure_days_df = failures_df.select("vault_id", "day").distinct()
    failure_days_df = failure_days_df.withColumn(
        "start", when(is_same_burst, None).otherwise(col("day"))
    )
    failure_days_df = failure_days_df.select(
        "vault_id", "day", F.max("start").over(vault_window).alias("first_day")
    )
    bursts_df = (
        failures_df.join(
            checkpoint_with_join_hint(failure_days_df), ["vault_id", "day"]
        )
        .groupBy("vault_id", "first_day")
        .agg(
            F.max("day").alias("last_day"),
            count("*").alias("failures"),
            count_distinct(*DRIVE_KEY).alias("drives"),
            count_distinct("model").alias("models"),
            count_distinct("pod_id").alias("pods"),
        )
    )
    return bursts_df.filter("drives >= 2")


def overheating_drives(
    df: DataFrame, margin_celsius: int = 10, min_peers: int = 3
) -> DataFrame:
    """Find temperature readings at least ``margin_celsius`` above their vault's exact median for the same date.

    The median is computed from a histogram of at most 99 temperature bins, regardless of vault size.
    """
    readings_df = df.select(*KEY, "vault_id", celsius().alias("celsius")).filter(
        "vault_id IS NOT NULL AND celsius IS NOT NULL"
    )
    bin_cols = ["vault_id", "date", "celsius"]
    histogram_df = readings_df.groupBy(*bin_cols).agg(count("*").alias("drives"))
    vault_date_window = Window.partitionBy("vault_id", "date")
    histogram_df = histogram_df.withColumns(
        {
            "peers": F.sum("drives").over(vault_date_window),
            "up_to": F.sum("drives").over(vault_date_window.orderBy("celsius")),
        }
    )
    lower_median, upper_median = (
        expr(f"min(if(2 * up_to {op} peers, celsius, NULL))").over(vault_date_window)
        for op in (">=", ">")
    )
    hot_bins_df = histogram_df.withColumn(
        "vault_median", (lower_median + upper_median) / 2
    )
    hot_bins_df = hot_bins_df.filter(
        f"peers >= {min_peers} AND celsius >= vault_median + {margin_celsius}"
    )
    return readings_df.join(checkpoint_with_join_hint(hot_bins_df), bin_cols).select(
        *KEY, "vault_id", "celsius", "vault_median", "peers"
    )
