"""Tests for partition sizes when rows are repartitioned for writing to the store."""

import pytest
from pyspark.sql.functions import spark_partition_id

from platterwatch.operators.packing import is_wide, pack
from platterwatch.schema import KEY, LEADING_COLUMNS, SMART_COLUMNS, subschema
from platterwatch.sinks import layout


def partition_sizes(df):
    return [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]


def make_history_df(spark, num_rows, num_smart_columns):
    smart_columns = SMART_COLUMNS[:num_smart_columns]
    key_exprs = ["'2024-01-05' AS date", "'M' AS model", "string(id) AS serial_number"]
    df = spark.range(num_rows).selectExpr(
        *key_exprs, *(f"id AS {name}" for name in smart_columns)
    )
    return df.to(subschema(LEADING_COLUMNS + smart_columns))


@pytest.mark.parametrize(
    ("rows_per_core", "smart_cells"), [(600_000, 60), (100_000, 510)]
)
def test_cells_per_partition_are_bounded_regardless_of_row_count_and_width(
    spark, rows_per_core, smart_cells
):
    num_rows = rows_per_core * spark.sparkContext.defaultParallelism
    df = make_history_df(spark, num_rows, smart_cells)
    sizes = partition_sizes(layout.repartition_for_write(df))
    assert sum(sizes) == num_rows and max(sizes) * len(df.columns) < 25_000_000


def test_cells_per_partition_are_bounded_for_packed_rows(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_TASK_CELLS", 30_000)
    df = make_history_df(spark, 4000, 20)
    [repartitioned_df] = layout.repartition_selected_rows(
        pack(df), pack(df).select(*KEY, is_wide())
    )
    sizes = partition_sizes(repartitioned_df)
    assert sum(sizes) == 4000 and max(sizes) * len(df.columns) < 33_000
