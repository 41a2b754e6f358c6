"""Tests for unpivoting the SMART columns into a long-format table with one row per reading."""

from platterwatch.smart.profile import write_long_table
from tests.support import assert_same_rows, make_drive_df


def test_writes_many_attribute_partitions_without_sort(spark, tmp_path):
    attribute_ids = range(1, 41)
    columns = " ".join(f"smart_{n}_raw" for n in attribute_ids)
    records = [
        ("2024-01-05", "M", "1", 99, *attribute_ids),
        ("2024-01-05", "M", "2", *[None] * 41),
    ]
    df = make_drive_df(
        spark, f"date model serial_number smart_200_normalized {columns}", *records
    )
    readings_df = write_long_table(df, f"{tmp_path}/readings").drop("date", "model")
    assert_same_rows(
        readings_df, [*(("1", n, n, None) for n in attribute_ids), ("1", 200, None, 99)]
    )
    assert len(list((tmp_path / "readings").glob("attribute_no=*"))) == 41

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    assert "Sort" not in next(
        plan
        for plan in plans
        if "WriteFiles" in plan and f"{tmp_path}/readings" in plan
    )
