"""Rank SMART attributes by how well they predict imminent drive failure."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, when

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.smart import raw, get_raw_attributes, raw_readings
from platterwatch.operators.auc import compute_roc_auc
from platterwatch.operators.lives import with_lifetime_end
from platterwatch.schema import DRIVE_KEY


def rank_attributes_by_auc(df: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Compute each attribute's ROC AUC for predicting failure within ``horizon_days``.

    Right-censored rows, near the last report of a drive that did not fail, are excluded: their outcome is unknown.
    """
    attributes = get_raw_attributes(df)
    days_left = datediff("end_day", "day")
    label = when(days_left > horizon_days, False).when(
        (days_left > 0) & col("failed_day").isNotNull(), True
    )
    labelled_df = with_lifetime_end(
        select_dated_rows(df, *DRIVE_KEY, "failure", *map(raw, attributes))
    ).withColumn("fails_soon", label)
    readings_df = raw_readings(
        labelled_df.filter("fails_soon IS NOT NULL"), attributes, "fails_soon"
    )
    return compute_roc_auc(
        readings_df, "raw_value", "fails_soon", ["attribute_no"]
    ).filter("auc IS NOT NULL")
