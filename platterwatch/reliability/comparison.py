"""Model reliability comparisons: confidence intervals, capacity rankings, age adjustment and change points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, try_divide

from platterwatch.functions.capacity import usual_capacity
from platterwatch.functions.poisson import poisson_mean
from platterwatch.functions.rates import (
    annualized_failure_rate,
    exposure_count_aggs,
    exposure_sum_aggs,
    with_annualized_failure_rate,
)
from platterwatch.reliability.rates import daily_exposure, model_exposure

HOURS_PER_HALF_YEAR = 4380
TERABYTE = 10**12

# Candidate change points whose gains differ by at most this much are treated as tied.
GAIN_TOLERANCE = 1e-9


def rate_confidence_intervals(df: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return each model's failure rate with an exact two-sided Poisson interval to show small-sample uncertainty."""
    tail_prob = (1 - confidence) / 2
    failures = col("failures")
    drive_days = col("drive_days")
    return with_annualized_failure_rate(model_exposure(df)).withColumns(
        {
            "rate_low": annualized_failure_rate(
                poisson_mean(failures - 1, 1 - tail_prob), drive_days
            ),
            "rate_high": annualized_failure_rate(
                poisson_mean(failures, tail_prob), drive_days
            ),
        }
    )


def rank_within_capacity(df: DataFrame, min_drive_days: int = 100) -> DataFrame:
    """Rank models by ascending failure rate within each capacity in TB, breaking ties by most drive days."""
    capacity_df = df.groupBy("model", "capacity_bytes").agg(*exposure_count_aggs())
    models_df = capacity_df.groupBy("model").agg(
        usual_capacity()["capacity_bytes"].alias("size"), *exposure_sum_aggs()
    )
    models_df = models_df.filter(
        f"size IS NOT NULL AND drive_days >= {min_drive_days}"
    ).withColumn("capacity_tb", expr(f"(size div {TERABYTE // 2} + 1) div 2"))
    # Use long division to 36 decimal places for exact ordering; distinct rates can compare equal as doubles.
    scaled = f"CAST(failures AS DECIMAL(19, 0)) * {10**18}"
    sort_keys = [
        expr(f"{scaled} div drive_days"),
        expr(f"({scaled} % drive_days * {10**18}) div drive_days"),
    ]
    rank_window = Window.partitionBy("capacity_tb").orderBy(
        *sort_keys, desc("drive_days"), "model"
    )
    size_rank = row_number().over(rank_window).alias("size_rank")
    return with_annualized_failure_rate(
        models_df.select("model", "capacity_tb", size_rank, "drive_days", "failures")
    )


def age_adjusted_ratios(df: DataFrame) -> DataFrame:
    """Return each model's ratio of observed to expected failures, using fleet-wide rates per age band."""
    age_band = expr(f"smart_9_raw div {HOURS_PER_HALF_YEAR}").alias("age_band")
    bands_df = (
        df.filter("smart_9_raw >= 0")
        .groupBy("model", age_band)
        .agg(*exposure_count_aggs())
    )
    age_window = Window.partitionBy("age_band")
    bands_df = bands_df.withColumn(
        "band_rate",
        F.sum("failures").over(age_window) / F.sum("drive_days").over(age_window),
    )
    models_df = bands_df.groupBy("model").agg(
        *exposure_sum_aggs(), expr("sum(drive_days * band_rate) AS expected_failures")
    )
    return models_df.withColumn(
        "failure_ratio", try_divide("failures", "expected_failures")
    )


def detect_rate_change_points(df: DataFrame, min_days: int = 30) -> DataFrame:
    """For each model with failures, find the day that best splits its history into two constant-rate segments.

    ``gain`` is the increase in Poisson log-likelihood from the split. Each segment needs at least ``min_days`` of data.
    """
    model_window = Window.partitionBy("model")
    prior_window = model_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    aggs = {
        "days": count("*"),
        "rows": F.sum("drive_days"),
        "failures": F.sum("failures"),
    }
    splits_df = daily_exposure(df).select(
        "model",
        "day",
        *(agg.over(prior_window).alias(f"{name}_before") for name, agg in aggs.items()),
        *(
            (agg.over(model_window) - agg.over(prior_window)).alias(f"{name}_after")
            for name, agg in aggs.items()
        ),
    )
    candidates_df = splits_df.filter(
        f"least(days_before, days_after) >= {min_days} AND failures_before + failures_after > 0"
    )

    def log_likelihood_sql(failures: str, exposure: str) -> str:
        return (
            f"if({failures} > 0, ({failures}) * ln(({failures}) / ({exposure})), 0e0)"
        )

    split_loglik = f"{log_likelihood_sql('failures_before', 'rows_before')} + {log_likelihood_sql('failures_after', 'rows_after')}"
    pooled_loglik = log_likelihood_sql(
        "failures_before + failures_after", "rows_before + rows_after"
    )
    scored_df = candidates_df.withColumn(
        "gain", expr(f"{split_loglik} - {pooled_loglik}")
    )
    best_df = scored_df.withColumn("top_gain", F.max("gain").over(model_window)).filter(
        f"gain >= top_gain - {GAIN_TOLERANCE}"
    )
    earliest_df = best_df.withColumn(
        "shift_day", F.min("day").over(model_window)
    ).filter("day = shift_day")
    rate_cols = (
        annualized_failure_rate(col(f"failures_{side}"), col(f"rows_{side}")).alias(
            f"rate_{side}"
        )
        for side in ("before", "after")
    )
    return earliest_df.select("model", "shift_day", "gain", *rate_cols)
