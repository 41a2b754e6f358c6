"""Cox proportional-hazards model of drive failure, with covariates taken from each drive's first report."""

import logging
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.smart import celsius, power_on_hours
from platterwatch.models.newton import Evaluation, ConvergenceError, maximize
from platterwatch.operators.lives import compute_lifetimes
from platterwatch.schema import DRIVE_KEY
from platterwatch.workspace import checkpoint

log = logging.getLogger(__name__)

COVARIATES = ["age_years", "celsius", "reallocated"]
# An unconverged fit is treated as diverging to infinity if any coefficient has reached this magnitude.
DIVERGENCE_THRESHOLD = 5


def estimate_hazard_ratios(df: DataFrame) -> DataFrame:
    """Estimate the hazard ratios per year of age, per degree Celsius and for having reallocated sectors.

    Drives whose first report is missing a covariate are excluded. Ties are handled with Breslow's method. If a
    covariate perfectly separates the failed drives from the rest, the likelihood has no maximum and the ratios
    only indicate the direction of the effect.
    """
    covariate_exprs = [power_on_hours() / 8760, celsius(), col("smart_5_raw") > 0]
    reports_df = select_dated_rows(
        df,
        *DRIVE_KEY,
        "failure",
        *(
            expr.cast("double").alias(name)
            for name, expr in zip(COVARIATES, covariate_exprs)
        ),
    )
    lifetimes_df = compute_lifetimes(
        reports_df, *(min_by(name, "day").alias(name) for name in COVARIATES)
    )
    lifetimes_df = checkpoint(
        lifetimes_df.select("duration_days", "failed", *COVARIATES).dropna()
    )

    try:
        coefficients = maximize(
            lambda beta: _evaluate_partial_likelihood(lifetimes_df, beta),
            np.zeros(len(COVARIATES)),
        )
    except ConvergenceError as error:
        coefficients = error.point
        if np.abs(coefficients).max() < DIVERGENCE_THRESHOLD:
            raise
        log.warning("The partial likelihood has no finite maximum")
    ratios_sql = ", ".join(
        f"'{name}', exp({value:.17e})" for name, value in zip(COVARIATES, coefficients)
    )
    counts_df = lifetimes_df.selectExpr(
        "count(*) AS drives", "count_if(failed) AS failed"
    )
    ratios_df = counts_df.selectExpr(
        "*", f"stack({len(COVARIATES)}, {ratios_sql}) AS (factor, hazard_ratio)"
    )
    return ratios_df.select("factor", "drives", "failed", "hazard_ratio")


def _evaluate_partial_likelihood(
    lifetimes_df: DataFrame, coefficients: np.ndarray
) -> Evaluation:
    """Evaluate the log partial likelihood and its derivatives in a single pass.

    Lifetimes are aggregated by duration, so at most one row per calendar day is collected to the driver.
    """
    terms = ["1e0", *COVARIATES]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    weight_sql = (
        "exp("
        + " + ".join(
            f"{value:.17e} * {name}" for name, value in zip(COVARIATES, coefficients)
        )
        + ")"
    )
    sum_exprs = [f"sum(if(failed, {term}, 0))" for term in terms] + [
        f"sum(weight * {terms[i]} * {terms[j]})" for i, j in pairs
    ]
    durations_df = (
        lifetimes_df.withColumn("weight", F.expr(weight_sql))
        .groupBy("duration_days")
        .agg(F.expr(f"array({', '.join(sum_exprs)})"))
    )
    duration_sums = np.array(
        [row[1] for row in sorted(durations_df.collect(), reverse=True)]
    ).reshape(-1, len(sum_exprs))

    # The risk set of a duration is all lifetimes at least that long, so accumulate in descending order of duration.
    moments = np.empty((len(duration_sums), len(terms), len(terms)))
    for (i, j), column in zip(pairs, duration_sums[:, len(terms) :].cumsum(axis=0).T):
        moments[:, i, j] = moments[:, j, i] = column
    failures = duration_sums[:, 0]
    failed_covariate_sums = duration_sums[:, 1 : len(terms)].sum(axis=0)
    moments = moments[failures > 0]
    failures = failures[failures > 0]
    with np.errstate(all="ignore"):
        normalized = moments / moments[:, :1, :1]
        means = normalized[:, 0, 1:]
        covariances = normalized[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
        log_likelihood = failed_covariate_sums @ coefficients - failures @ np.log(
            moments[:, 0, 0]
        )
        return Evaluation(
            log_likelihood,
            failed_covariate_sums - failures @ means,
            np.tensordot(failures, covariances, 1),
        )
