"""Logistic regression model of near-term drive failure risk, trained on individual SMART reports."""

import logging
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    expr,
    floor,
    least,
    lit,
    shiftleft,
    shiftright,
    when,
)

from platterwatch.functions.days import select_dated_rows, latest_day
from platterwatch.functions.smart import (
    WARNING_COLUMNS,
    celsius,
    power_on_hours,
    warning_count,
)
from platterwatch.operators.auc import compute_roc_auc
from platterwatch.operators.lives import failed_drives
from platterwatch.schema import DRIVE_KEY
from platterwatch.workspace import checkpoint

log = logging.getLogger(__name__)

HORIZON_DAYS = 30
RISK_INPUT_COLUMNS = [*WARNING_COLUMNS, "smart_9_raw", "smart_194_raw"]

# Pseudocount added to both classes for each feature combination, so that training data
# with only one class still has a finite fit.
SMOOTHING = 0.01
# Each feature fits in this many bits, so a report's features can be packed into one integer.
_FEATURE_BITS = 4


@dataclass(frozen=True)
class RiskModel:
    """Scores each report using only its own SMART values, so it works on both streaming and batch DataFrames."""

    regression: GeneralizedLinearRegressionModel

    @classmethod
    def learn(cls, history: DataFrame, failed_df: DataFrame | None = None) -> Self:
        """Train on the reports whose next ``HORIZON_DAYS`` are covered by ``history``.

        The features are bucketed, so the reports aggregate into counts for a few thousand feature
        combinations, and the solver iterates over those counts rather than the full table. Pass
        ``failed_df`` to reuse an existing ``failed_drives`` result for ``history``.
        """
        shifts = range(0, _FEATURE_BITS * len(_build_features()), _FEATURE_BITS)
        feature_key = sum(
            shiftleft(feature.cast("bigint"), shift)
            for feature, shift in zip(_build_features(), shifts)
        )
        reports_df = _with_failure_labels(
            history,
            failed_drives(history) if failed_df is None else failed_df,
            feature_key.alias("kind"),
        )
        labeled_df = reports_df.filter(
            (datediff(latest_day(history), "day") >= HORIZON_DAYS) & ~col("has_failed")
        )
        # An unlabeled placeholder row keeps the fit defined when there are no labeled reports.
        placeholder_df = history.sparkSession.range(1).selectExpr(
            *(f"bigint(NULL) AS {name}" for name in RISK_INPUT_COLUMNS)
        )
        outcomes_df = labeled_df.select("kind", "fails_soon").union(
            placeholder_df.select(feature_key, lit(None))
        )
        counts_df = outcomes_df.groupBy("kind").agg(
            expr(f"count(fails_soon) + double({2 * SMOOTHING}) AS reports"),
            expr(f"count_if(fails_soon) + double({SMOOTHING}) AS failures"),
        )
        unpacked_features = array(
            *(shiftright("kind", shift) % (1 << _FEATURE_BITS) for shift in shifts)
        )
        train_df = counts_df.select(
            array_to_vector(unpacked_features).alias("features"),
            "reports",
            expr("failures / reports AS label"),
        )
        estimator = GeneralizedLinearRegression(
            family="binomial",
            weightCol="reports",
            predictionCol="risk",
            regParam=1e-3,
            tol=1e-3,
        )
        return cls(estimator.fit(checkpoint(train_df)))

    @classmethod
    def load(cls, location: str) -> Self:
        return cls(GeneralizedLinearRegressionModel.load(location))

    def save(self, location: str) -> None:
        self.regression.save(location)

    def score(self, reports_df: DataFrame) -> DataFrame:
        """Add a ``risk`` column, from 0 to 1. The input must contain ``RISK_INPUT_COLUMNS``."""
        features_df = reports_df.withColumn(
            "features", array_to_vector(array(*_build_features()))
        )
        return self.regression.transform(features_df).drop("features")


def backtest(
    df: DataFrame, first_day: date, last_day: date, metrics_location: str
) -> DataFrame:
    """Train on rows before ``first_day``, and score working drives' reports from then through ``last_day``.

    The ROC AUC of the risk score and of a warning-count baseline are logged and written to
    ``metrics_location``.
    """
    failed_df = failed_drives(df)
    # ISO date strings sort chronologically, and a filter on the string column is pushed down to the Parquet scan.
    train_df = df.filter(col("date") < first_day.isoformat())
    model = RiskModel.learn(train_df, failed_df.filter(col("failed_day") < first_day))
    reports_df = _with_failure_labels(
        df,
        failed_df,
        "date",
        *RISK_INPUT_COLUMNS,
        warning_count().alias("warning_count"),
    )
    test_df = reports_df.filter(
        col("date").between(first_day.isoformat(), last_day.isoformat())
        & ~col("has_failed")
    )
    scores_df = checkpoint(
        model.score(test_df).select(
            *DRIVE_KEY, "day", "fails_soon", "warning_count", "risk"
        )
    )

    unpivoted_df = scores_df.selectExpr(
        "fails_soon",
        f"stack(2, 'risk', bigint(risk * {2**31}), 'warning_count', bigint(warning_count)) AS (score, value)",
    )
    metrics_df = checkpoint(
        compute_roc_auc(unpivoted_df, "value", "fails_soon", ["score"], score_bits=32)
    )
    metrics_df.write.parquet(metrics_location)
    auc_by_score = {row.score: row.auc for row in metrics_df.collect()}
    log.info(
        "Area under the ROC curve from %s to %s: %s", first_day, last_day, auc_by_score
    )
    return scores_df.withColumnsRenamed(
        {"day": "report_day", "fails_soon": f"fails_in_{HORIZON_DAYS}_days"}
    )


def _with_failure_labels(
    df: DataFrame, failed_df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Label dated rows with ``has_failed`` (on or before that day) and ``fails_soon`` (in the next ``HORIZON_DAYS``)."""
    days_left = datediff("failed_day", "day")
    labels = {
        "has_failed": days_left <= 0,
        "fails_soon": days_left.between(1, HORIZON_DAYS),
    }
    reports_df = select_dated_rows(df, *DRIVE_KEY, *columns).join(
        failed_df, DRIVE_KEY, "left"
    )
    return reports_df.withColumns(
        {name: coalesce(value, lit(False)) for name, value in labels.items()}
    )


def _build_features() -> list[Column]:
    """Build the feature columns.

    These are a flag and a log2 bucket per warning attribute, a multiple-warnings flag, the age in years
    and a high-temperature flag.
    """
    warning_flags = (expr(f"if({name} > 0, 1, 0)") for name in WARNING_COLUMNS)
    magnitudes = (
        expr(f"if({name} > 0, least(int(log2({name})), 10), 0)")
        for name in WARNING_COLUMNS
    )
    age_years = least(floor(coalesce(power_on_hours(), lit(0)) / 8760), lit(8))
    has_multiple_warnings = (warning_count() > 1).cast("int")
    is_hot = when(celsius() >= 40, 1).otherwise(0)
    return [*warning_flags, *magnitudes, has_multiple_warnings, age_years, is_hot]
