"""Drive service metrics: lifetimes, reporting gaps, the daily fleet census, and spare demand forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lag,
    row_number,
    when,
)

from platterwatch.functions.capacity import capacity_or_zero
from platterwatch.functions.days import select_dated_rows, fill_missing_days, latest_day
from platterwatch.functions.poisson import poisson_quantile
from platterwatch.functions.rates import exposure_count_aggs, is_failure
from platterwatch.operators.lives import compute_lifetimes
from platterwatch.schema import DRIVE_KEY


def compute_drive_lifetimes(df: DataFrame) -> DataFrame:
    """Return one row per drive with its service period, last known power-on hours, and outcome."""
    lifetimes_df = compute_lifetimes(
        select_dated_rows(df, *DRIVE_KEY, "failure", "smart_9_raw"),
        count("*").alias("days_reported"),
        expr(
            "max_by(smart_9_raw, if(smart_9_raw IS NOT NULL, day, NULL)) AS power_on_hours"
        ),
    )
    is_active = col("last_day") == latest_day(df)
    outcome = (
        when(col("failed"), "failed").when(is_active, "active").otherwise("removed")
    )
    return lifetimes_df.select(
        *DRIVE_KEY,
        "first_day",
        "last_day",
        "days_reported",
        "failed_day",
        "power_on_hours",
        outcome.alias("outcome"),
    )


def compute_daily_census(df: DataFrame) -> DataFrame:
    """Compute capacity and the number of drives present, reporting, added, departed and failed per calendar day.

    Fleet size is a running sum over the calendar, so each drive contributes only its first and last day to it.
    """
    reports_df = select_dated_rows(df, *DRIVE_KEY, "failure", "capacity_bytes")
    daily_totals_df = reports_df.groupBy("day").agg(
        *exposure_count_aggs(), F.sum(capacity_or_zero()).alias("capacity_bytes")
    )
    turnover_df = compute_lifetimes(reports_df).selectExpr(
        "stack(2, first_day, 1, 0, last_day, 0, 1) AS (day, added, last_seen)"
    )
    metric_cols = ["drive_days", "failures", "capacity_bytes", "added", "last_seen"]
    by_day = daily_totals_df.unionByName(turnover_df, allowMissingColumns=True).groupBy(
        "day"
    )
    by_day = fill_missing_days(
        by_day.agg(*(F.sum(name).alias(name) for name in metric_cols))
    )

    day_window = Window.orderBy("day")
    return by_day.select(
        col("day").alias("report_day"),
        (
            F.sum(col("added") - col("last_seen")).over(day_window) + col("last_seen")
        ).alias("in_fleet"),
        col("drive_days").alias("reporting"),
        "added",
        lag("last_seen", default=0).over(day_window).alias("departed"),
        "failures",
        "capacity_bytes",
    )


def find_reporting_gaps(df: DataFrame) -> DataFrame:
    """Find gaps between a drive's consecutive reports, and count the days in each gap on which no drive reported."""
    reports_df = select_dated_rows(df, *DRIVE_KEY)
    previous_day = lag("day").over(Window.partitionBy(*DRIVE_KEY).orderBy("day"))
    gaps_df = reports_df.withColumn("previous_day", previous_day).filter(
        "datediff(day, previous_day) > 1"
    )

    # At most one row per calendar day, so a single-partition window and a broadcast are both safe.
    report_days_df = (
        reports_df.select("day")
        .distinct()
        .withColumn("day_no", row_number().over(Window.orderBy("day")))
    )
    gaps_df = gaps_df.join(broadcast(report_days_df), "day").join(
        broadcast(report_days_df.toDF("previous_day", "previous_no")), "previous_day"
    )
    return gaps_df.selectExpr(
        *DRIVE_KEY,
        "date_add(previous_day, 1) AS gap_start",
        "date_sub(day, 1) AS gap_end",
        "datediff(day, previous_day) - 1 AS missing_days",
        "datediff(day, previous_day) - (day_no - previous_no) AS fleet_silent_days",
    )


def forecast_spare_demand(
    df: DataFrame, horizon_days: int = 90, service_level: float = 0.95
) -> DataFrame:
    """Forecast the spares per datacenter and model that cover upcoming failures with probability ``service_level``."""
    reports_df = select_dated_rows(
        df, "model", "failure", expr("coalesce(datacenter, 'unknown') AS datacenter")
    )
    reports_df = reports_df.withColumn(
        "in_service", (col("day") == latest_day(df)) & ~is_failure()
    )
    exposure_df = reports_df.groupBy("datacenter", "model").agg(
        count_if("in_service").alias("drives"), *exposure_count_aggs()
    )
    model_window = Window.partitionBy("model")
    expected_failures = (
        col("drives")
        * float(horizon_days)
        * F.sum("failures").over(model_window)
        / F.sum("drive_days").over(model_window)
    )
    demand_df = exposure_df.select(
        "datacenter", "model", "drives", expected_failures.alias("expected_failures")
    ).filter("drives > 0")
    return demand_df.withColumn(
        "spares", poisson_quantile(col("expected_failures"), service_level)
    )
