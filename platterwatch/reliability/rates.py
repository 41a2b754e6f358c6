"""Annualized failure rates by model and other dimensions.

Every function takes a DataFrame of drive stats. Models are heavily skewed (one can account for a third
of the rows), so counts are pre-aggregated before shuffling. Windows run over aggregated counts or a
single drive's history, never over a model's raw rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    grouping_id,
    left,
    length,
    lit,
    max_by,
    months_between,
    trunc,
    unix_date,
    when,
)

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.rates import (
    annualized_failure_rate,
    exposure_count_aggs,
    exposure_sum_aggs,
    with_annualized_failure_rate,
)
from platterwatch.functions.smart import celsius
from platterwatch.schema import DRIVE_KEY

LOCATION = ["datacenter", "cluster_id", "vault_id", "pod_id"]
HOURS_PER_QUARTER = 2190


def model_exposure(df: DataFrame) -> DataFrame:
    """Count drive days and failures per model, including rows with unparseable dates."""
    return df.groupBy("model").agg(*exposure_count_aggs())


def daily_exposure(df: DataFrame) -> DataFrame:
    """Count drive days and failures per model and calendar ``day``."""
    return (
        select_dated_rows(df, "model", "failure")
        .groupBy("model", "day")
        .agg(*exposure_count_aggs())
    )


def drive_days(df: DataFrame) -> DataFrame:
    """Count drive days per model, including the day of a failure."""
    return df.groupBy("model").agg(count("*").alias("drive_days"))


def failures(df: DataFrame) -> DataFrame:
    """Count failures per model, omitting models with none."""
    return df.filter("failure = 1").groupBy("model").agg(count("*").alias("failures"))


def rates_by_model(df: DataFrame) -> DataFrame:
    """Compute the failure rate of each model with failures, sorted by model, in a single two-column scan."""
    return with_annualized_failure_rate(
        model_exposure(df).filter("failures > 0")
    ).orderBy("model")


def rates_by_quarter(df: DataFrame) -> DataFrame:
    """Compute each model's failure rate per calendar quarter and its cumulative rate through that quarter."""
    by_drive = select_dated_rows(df, *DRIVE_KEY, "failure").groupBy(
        *DRIVE_KEY, trunc("day", "quarter").alias("quarter_start")
    )
    quarterly_df = _aggregate_drive_counts(
        by_drive.agg(*exposure_count_aggs()), "model", "quarter_start"
    )
    return quarterly_df.withColumn(
        "rate_to_date",
        annualized_failure_rate(
            *_window_sums(Window.partitionBy("model").orderBy("quarter_start"))
        ),
    )


def rates_by_brand(df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Compute failure rates per brand, assigning models to brands by longest prefix match."""
    brands_df = (
        prefixes_df.dropna().groupBy("model_prefix").agg(F.min("brand").alias("brand"))
    )
    # Truncate each model name to every known prefix length so that prefix matching becomes an equi-join.
    prefix_lengths = prefixes_df.select(collect_set(length("model_prefix"))).scalar()
    exploded_df = (
        model_exposure(df)
        .withColumn("lengths", prefix_lengths)
        .withColumn("length", explode_outer("lengths"))
    )
    matches_df = exploded_df.withColumn("model_prefix", left("model", "length")).join(
        brands_df, "model_prefix", "left"
    )
    longest_match = max_by("brand", when(col("brand").isNotNull(), col("length")))
    models_df = matches_df.groupBy("model", "drive_days", "failures").agg(
        coalesce(longest_match, lit("unknown")).alias("brand")
    )
    return with_annualized_failure_rate(
        models_df.groupBy("brand").agg(count("*").alias("models"), *exposure_sum_aggs())
    )


def rates_by_location(df: DataFrame) -> DataFrame:
    """Roll up failure rates from pods (``depth`` 4) to the fleet (0). Null locations form their own groups."""
    pods_df = df.groupBy(*LOCATION).agg(*exposure_count_aggs())
    depth = (len(LOCATION) - bit_count(grouping_id())).alias("depth")
    rollup_df = pods_df.rollup(*LOCATION).agg(depth, *exposure_sum_aggs())
    return with_annualized_failure_rate(
        rollup_df.select("depth", *LOCATION, "drive_days", "failures")
    )


def rates_by_age(df: DataFrame) -> DataFrame:
    """Compute each model's failure rate per quarter of power-on time (the bathtub curve). Unknown ages map to -1."""
    age_quarter = expr(
        f"if(smart_9_raw >= 0, smart_9_raw div {HOURS_PER_QUARTER}, -1)"
    ).alias("age_quarter")
    return _aggregate_drive_counts(
        df.groupBy(*DRIVE_KEY, age_quarter).agg(*exposure_count_aggs()),
        "model",
        "age_quarter",
    )


def rates_by_temperature(
    df: DataFrame, lookback_days: int = 30, band_width: int = 5
) -> DataFrame:
    """Compute failure rates by mean drive temperature over the lookback period. Band -1 means no readings."""
    readings_df = select_dated_rows(
        df, *DRIVE_KEY, "failure", celsius().alias("celsius")
    )
    drive_window = Window.partitionBy(*DRIVE_KEY).orderBy(unix_date("day"))

    def aggregate_lookback(agg: Column) -> Column:
        # Subtract two running totals: Spark recomputes sliding frames per row but updates growing frames incrementally.
        through_yesterday, before_lookback = (
            coalesce(
                agg.over(drive_window.rangeBetween(Window.unboundedPreceding, -days)),
                lit(0),
            )
            for days in (1, lookback_days + 1)
        )
        return through_yesterday - before_lookback

    lookback_df = readings_df.select(
        "failure",
        aggregate_lookback(F.sum("celsius")).alias("total"),
        aggregate_lookback(count("celsius")).alias("readings"),
    )
    band = expr(
        f"if(readings > 0, int(total div (readings * {band_width})) * {band_width}, -1)"
    )
    return with_annualized_failure_rate(
        lookback_df.groupBy(band.alias("band_celsius")).agg(*exposure_count_aggs())
    )


def rates_by_cohort(df: DataFrame) -> DataFrame:
    """Compute each model's failure rate by cohort (month first seen) and calendar months in service."""
    month = trunc("day", "month").alias("month")
    monthly_df = (
        select_dated_rows(df, *DRIVE_KEY, "failure")
        .groupBy(*DRIVE_KEY, month)
        .agg(*exposure_count_aggs())
    )
    monthly_df = monthly_df.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(*DRIVE_KEY))
    )
    monthly_df = monthly_df.withColumn(
        "months_in_service", months_between("month", "cohort_month").cast("int")
    )
    return _aggregate_drive_counts(
        monthly_df, "model", "cohort_month", "months_in_service"
    )


def rolling_rates(df: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute each model's failure rate over the trailing ``window_days`` calendar days, for each day with data."""
    trailing_window = (
        Window.partitionBy("model")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_failures, rolling_days = _window_sums(trailing_window)
    rolling_df = daily_exposure(df).select(
        "model",
        col("day").alias("report_day"),
        rolling_days.alias("drive_days"),
        rolling_failures.alias("failures"),
    )
    return with_annualized_failure_rate(rolling_df)


def _aggregate_drive_counts(per_drive_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate per-drive counts into group totals and failure rates. Expects one row per drive and group."""
    return with_annualized_failure_rate(
        per_drive_df.groupBy(*group_cols).agg(
            count("*").alias("drives"), *exposure_sum_aggs()
        )
    )


def _window_sums(window: WindowSpec) -> tuple[Column, Column]:
    return F.sum("failures").over(window), F.sum("drive_days").over(window)
