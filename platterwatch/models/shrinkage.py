"""Empirical Bayes shrinkage of per-model failure rates toward the fleet rate. Models with less data shrink more."""

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from platterwatch.functions.rates import annualized_failure_rate
from platterwatch.reliability.rates import model_exposure
from platterwatch.workspace import checkpoint

PRIOR_STRENGTH_RANGE = (0.1, 1000.0)

# A polynomial of this degree in ln(strength) approximates the log-likelihood gradient to within rounding error.
_CHEBYSHEV_DEGREE = 63


def compute_shrunk_rates(df: DataFrame) -> DataFrame:
    """Compute each model's posterior rate under a gamma prior, with ``prior_strength`` fitted by maximum likelihood."""
    exposure_df = checkpoint(model_exposure(df))
    fleet_rate = exposure_df.selectExpr("sum(failures) / sum(drive_days)").first()[0]
    if not fleet_rate:
        return exposure_df.withColumns(
            {"prior_strength": lit(None).cast("double"), "shrunk_rate": lit(0.0)}
        )
    expected = col("drive_days") * fleet_rate
    strength = _fit_prior_strength(
        exposure_df.select("failures", expected.alias("expected"))
    )
    posterior_failures = expected * (strength + col("failures")) / (strength + expected)
    return exposure_df.withColumns(
        {
            "prior_strength": lit(strength),
            "shrunk_rate": annualized_failure_rate(
                posterior_failures, col("drive_days")
            ),
        }
    )


def _fit_prior_strength(models_df: DataFrame) -> float:
    """Find the prior strength that maximizes the negative binomial likelihood, in one pass over the models.

    The pass evaluates the log-likelihood gradient at Chebyshev nodes. The roots of the interpolating
    polynomial give all stationary points, and its integral identifies the global maximum.
    """

    def compute_gradients(log_strengths: np.ndarray) -> list[float]:
        strengths_sql = ", ".join(f"{value:.17e}" for value in np.exp(log_strengths))
        digamma_sql = f"{_digamma('(a + failures)')} - {_digamma('a')}"
        gradient_sql = f"{digamma_sql} - log1p(expected / a) + (expected - failures) / (a + expected)"
        nodes_df = models_df.selectExpr(
            "*", f"posexplode(array({strengths_sql})) AS (point, a)"
        )
        return [
            total
            for _, total in sorted(
                nodes_df.groupBy("point")
                .agg(expr(f"sum(a * ({gradient_sql}))"))
                .collect()
            )
        ]

    low, high = np.log(PRIOR_STRENGTH_RANGE)
    gradient = Chebyshev.interpolate(
        compute_gradients, _CHEBYSHEV_DEGREE, domain=[low, high]
    )
    candidates = [
        np.exp(root.real)
        for root in gradient.roots()
        if abs(root.imag) < 1e-9 and low < root.real < high
    ]
    log_likelihood = gradient.integ()
    return float(
        max(
            [*PRIOR_STRENGTH_RANGE, *candidates],
            key=lambda strength: log_likelihood(np.log(strength)),
        )
    )


def _digamma(x: str) -> str:
    """Return SQL for digamma(x), using the recurrence relation to shift to x + 10, where the asymptotic series is accurate."""
    shifted_x = f"({x} + 10)"
    series_sql = " + ".join(
        f"pow({shifted_x}, {-power}) / {divisor}"
        for power, divisor in {1: 2, 2: 12, 4: -120, 6: 252, 8: -240, 10: 132}.items()
    )
    recurrence_sql = " + ".join(f"1 / ({x} + {offset})" for offset in range(10))
    return f"(ln{shifted_x} - ({series_sql}) - ({recurrence_sql}))"
