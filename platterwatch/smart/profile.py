"""SMART attribute profiling. SMART columns missing from the input are treated as null."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched, combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from platterwatch.functions.smart import (
    raw,
    get_raw_attributes,
    raw_readings,
    get_smart_columns,
)
from platterwatch.schema import ATTRIBUTES, KEY
from platterwatch.session import setting
from platterwatch.workspace import spread

# The warning attributes, plus power-on hours, power cycles and temperature.
HEALTH_ATTRIBUTES = (5, 9, 12, 187, 188, 194, 197, 198)

QUANTILES = {"raw_p50": 0.5, "raw_p90": 0.9, "raw_p99": 0.99}

# Each open file buffers a row group, so these two settings bound task memory when writing the long table.
ATTRIBUTES_PER_TASK = 16
ROW_GROUP_BYTES = 8 << 20


def write_long_table(df: DataFrame, location: str) -> DataFrame:
    """Write one row per drive day and reported attribute, partitioned by attribute, and return that table.

    Each task reads the columns of a few attributes and keeps one file open per attribute, which avoids a sort.
    """
    spark = df.sparkSession
    attributes = sorted(
        {int(name.split("_")[1]) for name in get_smart_columns(df)}
    ) or [min(ATTRIBUTES)]
    readings_df = reduce(
        DataFrame.union,
        (
            _unpivot_readings(df, group)
            for group in batched(attributes, ATTRIBUTES_PER_TASK)
        ),
    )
    # Spark falls back to sort-based writes as soon as this many files are open.
    with setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(ATTRIBUTES_PER_TASK + 1)
    ):
        writer = readings_df.write.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.partitionBy("attribute_no").parquet(location, compression="zstd")
    return (
        spark.read.schema(readings_df.schema)
        .parquet(location)
        .select(*readings_df.columns)
    )


def _unpivot_readings(df: DataFrame, attributes: Sequence[int]) -> DataFrame:
    smart_columns = get_smart_columns(df)

    def build_array_sql(suffix: str) -> str:
        names = (f"smart_{attribute_no}_{suffix}" for attribute_no in attributes)
        return f"array({', '.join(name if name in smart_columns else 'bigint(NULL)' for name in names)})"

    arrays_df = spread(
        df.selectExpr(
            *KEY,
            f"{build_array_sql('raw')} AS raws",
            f"{build_array_sql('normalized')} AS normalized",
        )
    )
    readings_df = arrays_df.selectExpr(
        *KEY, "normalized", "posexplode(raws) AS (place, raw_value)"
    ).selectExpr(
        *KEY,
        f"array({', '.join(map(str, attributes))})[place] AS attribute_no",
        "raw_value",
        "normalized[place] AS normalized_value",
    )
    return readings_df.filter("coalesce(raw_value, normalized_value) IS NOT NULL")


def coverage(df: DataFrame) -> DataFrame:
    """Compute the non-null count, coverage, range and mean of raw values per model and reported attribute."""
    # Add a dummy attribute 0 to every row so the same scan also yields each model's row count.
    readings_df = raw_readings(
        df.withColumn(raw(0), expr("0L")), [0, *get_raw_attributes(df)], "model"
    )
    # Sum the high and low 32 bits separately as doubles, so large values neither overflow nor swamp small ones.
    sum_sql = f"sum(double(raw_value div {2**32})) * {2**32} + sum(double(raw_value % {2**32}))"
    stats_df = readings_df.groupBy("model", "attribute_no").agg(
        count("*").alias("readings"),
        expr("count_if(raw_value != 0) AS nonzero"),
        F.min("raw_value").alias("raw_min"),
        F.max("raw_value").alias("raw_max"),
        expr(f"({sum_sql}) / count(*) AS raw_mean"),
    )
    coverage_ratio = (
        col("readings") / F.max("readings").over(Window.partitionBy("model"))
    ).alias("coverage")
    stats_df = stats_df.select(
        "model",
        "attribute_no",
        "readings",
        coverage_ratio,
        "nonzero",
        "raw_min",
        "raw_max",
        "raw_mean",
    )
    return stats_df.filter("attribute_no > 0")


def compute_correlations(
    df: DataFrame, attributes: Sequence[int] = HEALTH_ATTRIBUTES
) -> DataFrame:
    """Compute the Pearson correlation of ln(1 + raw) per attribute pair, over rows where both are non-negative."""
    pairs = list(combinations(sorted(attributes), 2))
    log_values_df = df.selectExpr(
        *(
            f"if({raw(attribute_no)} >= 0, log1p({raw(attribute_no)}), NULL) AS log_{attribute_no}"
            for attribute_no in attributes
        )
    )
    stack_args = ", ".join(f"{a}, {b}, log_{a}, log_{b}" for a, b in pairs)
    points_df = log_values_df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (attribute_a, attribute_b, x, y)"
    ).dropna()
    # Rounding error can give a constant series a tiny variance, so detect constants by comparing min and max.
    correlation_sql = """
        if(min(x) < max(x) AND min(y) < max(y), try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"""
    correlations_df = points_df.groupBy("attribute_a", "attribute_b").agg(
        count("*").alias("row_count"), expr(correlation_sql).alias("correlation")
    )
    values_sql = ", ".join(f"({a}, {b})" for a, b in pairs)
    all_pairs_df = df.sparkSession.sql(
        f"VALUES {values_sql} AS pairs (attribute_a, attribute_b)"
    )
    return all_pairs_df.join(
        correlations_df, ["attribute_a", "attribute_b"], "left"
    ).fillna({"row_count": 0})


def approximate_quantiles(df: DataFrame, sketch_size: int = 2000) -> DataFrame:
    """Estimate the p50, p90 and p99 raw values per model and attribute, within 0.2% rank error by default.

    Each task builds partial sketches, and only those are shuffled. Uses KLL sketches of 64-bit integers
    because ``approx_percentile`` converts to doubles and would return values that no drive reported.
    """
    sketch_exprs = (
        f"struct({attribute_no} AS attribute_no, count({column}) AS readings, "
        f"kll_sketch_agg_bigint({column}, {sketch_size}) AS sketch)"
        for attribute_no, column in [
            (attribute_no, raw(attribute_no)) for attribute_no in get_raw_attributes(df)
        ]
        or [(0, "bigint(NULL)")]
    )
    sketches_df = df.groupBy("model").agg(
        expr(f"array({', '.join(sketch_exprs)}) AS attributes")
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_bigint(sketch, double({quantile})) AS {name}"
        for name, quantile in QUANTILES.items()
    )
    non_empty_df = sketches_df.selectExpr("model", "inline(attributes)").filter(
        "readings > 0"
    )
    return non_empty_df.selectExpr("model", "attribute_no", "readings", *quantile_exprs)
