"""Predict the days to failure of drives with SMART warnings, to prioritize replacements."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    exp,
    expr,
    first,
    greatest,
    least,
    lit,
    log,
    log1p,
    signum,
    unix_date,
)

from platterwatch.functions.smart import WARNING_COLUMNS, warning_count
from platterwatch.operators.lives import filter_failed_drives
from platterwatch.schema import DRIVE_KEY
from platterwatch.workspace import checkpoint

# Counters are capped here because larger values indicate a corrupt reading rather than a worse drive.
MAX_PLAUSIBLE_COUNT = 10_000
MAX_PREDICTED_DAYS = 36_500


def build_training_examples(df: DataFrame) -> DataFrame:
    """Return the pre-failure reports with warnings from failed drives, with ``days_left`` and ``features``.

    The features use no future data: the error count, the number of warnings, the increase in errors
    over the past week and since the first warning, and the days since the first warning.
    """
    error_count = expr(
        " + ".join(
            f"least(greatest({name}, 0), {MAX_PLAUSIBLE_COUNT})"
            for name in WARNING_COLUMNS
        )
    )
    reports_df = filter_failed_drives(
        df, error_count.alias("errors"), warning_count().alias("warnings")
    )
    drive_window = Window.partitionBy(*DRIVE_KEY).orderBy(unix_date("day"))
    weekly_increase = col("errors") - F.min("errors").over(
        drive_window.rangeBetween(-7, 0)
    )
    features = array(
        log1p("errors"),
        "warnings",
        log1p(weekly_increase),
        signum(weekly_increase),
        log1p("errors") - log1p(first("errors").over(drive_window)),
        log1p(datediff("day", first("day").over(drive_window))),
    )
    return reports_df.filter("warnings > 0 AND day < failed_day").select(
        *DRIVE_KEY,
        "day",
        "failed_day",
        datediff("failed_day", "day").alias("days_left"),
        array_to_vector(features).alias("features"),
    )


def backtest(df: DataFrame, first_day: date) -> DataFrame:
    """Train on drives that failed before ``first_day``, and predict for those that failed on or after it.

    The label is log-transformed, which targets the median and keeps the few drives with months of
    warnings from dominating the fit. Predictions are null if the training set is empty.
    """
    examples_df = checkpoint(build_training_examples(df))
    train_df = examples_df.filter(col("failed_day") < first_day)
    test_df = examples_df.filter(col("failed_day") >= first_day)
    if train_df.isEmpty():
        predicted_days = lit(None).cast("double")
    else:
        regression = LinearRegression(solver="normal", regParam=0.01)
        test_df = regression.fit(
            train_df.withColumn("label", log("days_left"))
        ).transform(test_df)
        predicted_days = exp(
            least(greatest("prediction", lit(0.0)), lit(math.log(MAX_PREDICTED_DAYS)))
        )
    return test_df.select(
        *DRIVE_KEY,
        col("day").alias("report_day"),
        "days_left",
        predicted_days.alias("predicted_days"),
    )
