"""Weibull lifetime distribution per drive model. A shape below 1 indicates early failures; above 1, wear-out."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.smart import power_on_hours
from platterwatch.operators.lives import compute_lifetimes
from platterwatch.schema import DRIVE_KEY

SHAPE_RANGE = (0.2, 10.0)
MIN_FAILURES = 5


def fit_weibull(df: DataFrame) -> DataFrame:
    """Fit each model by maximum likelihood over power-on age, accounting for left truncation and right censoring.

    The likelihood depends only on the entry, exit and failure counts at each hour of age. Each model is fitted
    on those counts, so the group size is bounded by the maximum lifetime in hours, not by the number of drives.
    """
    measured_day_sql = "if(hours IS NOT NULL, day, NULL)"
    lifetimes_df = compute_lifetimes(
        select_dated_rows(df, *DRIVE_KEY, "failure", power_on_hours().alias("hours")),
        expr(f"min({measured_day_sql}) AS entry_day"),
        expr(f"min_by(hours, {measured_day_sql}) AS entry_hours"),
    ).where("entry_day <= end_day")
    exit_hours_sql = "entry_hours + 24 * (datediff(end_day, entry_day) + 1)"
    events_df = lifetimes_df.selectExpr(
        "model",
        f"stack(2, entry_hours, 1, 0, 0, {exit_hours_sql}, 0, 1, int(failed)) AS (hours, entries, exits, failures)",
    )
    counts_df = events_df.groupBy("model", "hours").agg(
        *(F.sum(name).alias(name) for name in ("entries", "exits", "failures"))
    )
    return counts_df.groupBy("model").applyInPandas(
        _fit_model,
        "model string, drives bigint, failed bigint, shape double, scale_days double",
    )


def _fit_model(counts: pd.DataFrame) -> pd.DataFrame:
    failure_count = counts["failures"].sum()
    shape, scale_days = (
        _maximize_likelihood(counts[counts["hours"] > 0])
        if failure_count >= MIN_FAILURES
        else (np.nan, np.nan)
    )
    result = {
        "model": counts["model"].iloc[0],
        "drives": counts["exits"].sum(),
        "failed": failure_count,
        "shape": shape,
        "scale_days": scale_days,
    }
    return pd.DataFrame([result])


def _maximize_likelihood(counts: pd.DataFrame) -> tuple[float, float]:
    """Return the maximum likelihood shape and scale (in days).

    The optimal scale has a closed form for any shape, and the resulting profile log-likelihood is concave,
    so the shape is found by bisection on its gradient.
    """
    max_hours = counts["hours"].max()
    log_age = np.log(counts["hours"].to_numpy() / max_hours)
    net_exits = (counts["exits"] - counts["entries"]).to_numpy()
    failures = counts["failures"].to_numpy()
    mean_log_failure_age = np.average(log_age, weights=failures)

    low, high = SHAPE_RANGE
    while high - low > 1e-13:
        shape = (low + high) / 2
        exposure = net_exits * np.exp(shape * log_age)
        gradient = (
            1 / shape + mean_log_failure_age - exposure @ log_age / exposure.sum()
        )
        low, high = (shape, high) if gradient > 0 else (low, shape)
    return shape, max_hours / 24 * (exposure.sum() / failures.sum()) ** (1 / shape)
