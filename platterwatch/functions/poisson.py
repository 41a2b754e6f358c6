"""Exact Poisson confidence limits and quantiles, which Spark has no built-in functions for.

These are Pandas UDFs, intended for pre-aggregated counts.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def poisson_mean(count: Column, probability: float) -> Column:
    """Return the Poisson mean at which P(X <= ``count``) equals ``probability``, or 0 for a negative count."""

    @pandas_udf("double")
    def mean_udf(counts: pd.Series) -> pd.Series:
        return counts.map(
            {value: _solve_mean(int(value), probability) for value in counts.unique()}
        )

    return mean_udf(count)


def poisson_quantile(mean: Column, probability: float) -> Column:
    """Return the smallest k such that P(X <= k) >= ``probability`` for a Poisson variable with the given mean."""

    @pandas_udf("bigint")
    def quantile_udf(means: pd.Series) -> pd.Series:
        return means.map(
            {value: _compute_quantile(value, probability) for value in means.unique()}
        )

    return quantile_udf(mean)


def _compute_pmf(mean: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts and probabilities of the Poisson PMF, truncating the negligible tails."""
    half_width = 10 * math.sqrt(mean) + 40
    counts = np.arange(max(int(mean - half_width), 0), int(mean + half_width))
    # The recurrence P(k) = P(k - 1) * mean / k is numerically stable for any mean.
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(mean / counts[1:]))])
    weights = np.exp(log_weights - log_weights.max())
    return counts, weights / weights.sum()


def _solve_mean(count: int, probability: float) -> float:
    """Solve for the mean by Newton's method. The derivative of P(X <= count) in the mean is -P(X = count).

    Iteration starts at the inflection point, so it converges monotonically to a root on either side.
    """
    if count < 0:
        return 0.0
    if count == 0:
        return -math.log(probability)
    mean, step = float(count), math.inf
    while abs(step) > 1e-10 * mean:
        counts, pmf = _compute_pmf(mean)
        step = (pmf[counts <= count].sum() - probability) / pmf[count - counts[0]]
        mean += step
    return mean


def _compute_quantile(mean: float, probability: float) -> int:
    if mean == 0:
        return 0
    counts, pmf = _compute_pmf(mean)
    return int(counts[np.searchsorted(np.cumsum(pmf), probability)])
