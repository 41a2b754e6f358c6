"""Tests for the query plans that jobs rely on at scale, and for code paths that only large inputs trigger."""

import os
import random
import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from platterwatch import Store
from platterwatch.definitions import get_sql_definition
from platterwatch.fleet import placement
from platterwatch.jobs import discover_jobs
from platterwatch.operators import dedup, joins
from platterwatch.operators.auc import compute_roc_auc
from platterwatch.operators.ordering import with_running_total
from platterwatch.operators.packing import pack
from platterwatch.operators.validation import validate_units, filter_valid_records
from platterwatch.reliability.queries import failure_rates, failures
from platterwatch.schema import KEY, LEADING_COLUMNS, subschema
from platterwatch.session import setting
from platterwatch.sinks import layout
from platterwatch.sources.tables import drive_stats, incoming_stats
from platterwatch.workspace import Workspace, get_shared_folder
from tests.support import assert_same_rows, make_drive_df, run_sql_with_ctes, run_sql


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_failure_rates_scans_once_and_prunes_to_two_columns(spark, sample_data):
    schemas = re.findall(
        r"ReadSchema: (\S+)",
        get_executed_plan(failure_rates(spark, sample_data / "sf0.001")),
    )
    assert schemas == ["struct<model:string,failure:smallint>"]


def test_failure_filter_is_pushed_down(spark, sample_data):
    assert "EqualTo(failure,1)" in get_executed_plan(
        failures(spark, sample_data / "sf0.001")
    )


def test_duplicate_keys_are_dropped_before_shuffle(spark, sample_data):
    plan = get_executed_plan(
        dedup.deduplicate_keep_first(
            incoming_stats(spark, sample_data / "sf0.001"), "load_seq"
        )
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_load_reads_only_key_columns_from_matching_month_partitions(spark, tmp_path):
    df = make_drive_df(
        spark,
        "date model serial_number",
        ("2024-01-05", "M", "1"),
        ("2024-02-05", "M", "1"),
    )
    store = Store(spark, tmp_path)
    store.import_history(df)
    with store.run() as run:
        plan = get_executed_plan(run.new_rows(df.filter("date > '2024-02'"), "date"))
    assert re.search(
        r"PartitionFilters: \[.*= 202402\)\], PushedFilters: \[.*EqualTo\(date,2024-02-05\)",
        plan,
    )
    assert "ReadSchema: struct<date:string,serial_number:string,model:string>" in plan


@pytest.mark.parametrize(
    "bound",
    [
        ("MAX_LISTED_DATES", 3),
        ("MAX_BROADCAST_HASHES", 300),
        ("MAX_BROADCAST_HASHES", 0),
    ],
)
def test_exclude_stored_keys_matches_sql_above_size_thresholds(
    spark, sample_data, monkeypatch, bound
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(dedup, *bound)
    data_dir = sample_data / "sf0.01"
    new_df = dedup.exclude_stored_keys(
        incoming_stats(spark, data_dir), drive_stats(spark, data_dir).select(*KEY)
    )
    assert re.search("SortMergeJoin.*LeftAnti", get_executed_plan(new_df))
    expected_sql = "SELECT load_seq FROM incoming_stats ANTI JOIN drive_stats USING (date, model, serial_number)"
    assert_same_rows(
        new_df.select("load_seq"), run_sql_with_ctes(data_dir, expected_sql)
    )


@pytest.mark.parametrize(
    "name",
    [
        "slot_replacements",
        "replacement_chains",
        "failure_bursts",
        "overheating_drives",
        "rows_after_failure",
        "serial_model_conflicts",
    ],
)
def test_joins_match_sql_above_broadcast_threshold(
    spark, sample_data, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    job = discover_jobs()[name]
    data_dir = sample_data / "sf0.01"
    result_df = job(spark, data_dir)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_same_rows(result_df, run_sql(data_dir, get_sql_definition(job))[1])


def test_exclude_stored_keys_splits_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    serial_number_expr = "string(if(id % 20 > 0, 1, id)) AS serial_number"
    batch_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id", "'d' AS date", "'M' AS model", serial_number_expr
    )
    new_df = dedup.exclude_stored_keys(batch_df, batch_df.filter("id % 40 = 0"))
    assert (new_df.columns, new_df.count()) == (batch_df.columns, 50_000 - 1250)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert largest_partition_share(new_df) < 0.2


def test_broadcast_respects_byte_limit_despite_low_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    for width, strategy in ((10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")):
        right_df = spark.range(5).selectExpr(
            "id", f"array(struct(repeat('x', {width}))) AS cells"
        )
        assert strategy in get_executed_plan(
            spark.range(10**9).join(joins.checkpoint_with_join_hint(right_df), "id")
        )


def test_replacement_chains_avoid_skew_on_placeholder_slot(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    slot_exprs = [f"'0' AS {name}" for name in ("vault_id", "pod_id", "pod_slot_num")]
    date_expr = "if(id = 0, '2024-01-01', '2024-01-02') AS date"
    df = spark.range(20_000).selectExpr(
        date_expr,
        "'M' AS model",
        "string(id) AS serial_number",
        "0 AS failure",
        *slot_exprs,
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        chains_df = placement.replacement_chains(df)
        assert largest_partition_share(chains_df) < 0.2
    assert_same_rows(
        chains_df.groupBy("origin_serial_number", "generation").count(),
        [("0", 0, 1), ("0", 1, 19_999)],
    )


def test_records_of_large_unit_are_spread_across_partitions(spark):
    headers_df = spark.createDataFrame(
        [(1, ["date"])], "unit_id bigint, header_names array<string>"
    )
    records_df = spark.range(600_000).selectExpr(
        "1L AS unit_id", "id AS row_no", "array('d') AS cells"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert (
            largest_partition_share(
                filter_valid_records(validate_units(headers_df, records_df), records_df)
            )
            < 0.3
        )


def test_skewed_date_is_written_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 1000)
    date_expr = (
        "elt(int(least(id % 10, 2)) + 1, 'unknown', '2024-01-31', '2024-02-01') AS date"
    )
    df = spark.range(10_000).selectExpr(
        date_expr, "'M' AS model", "string(id) AS serial_number"
    )
    repartitioned_df = layout.repartition_for_write(df)
    assert largest_partition_share(repartitioned_df) < 0.12
    assert_same_rows(
        repartitioned_df.groupBy("month").count(),
        [(0, 1000), (202401, 1000), (202402, 8000)],
    )


def test_load_shuffles_and_sorts_once_despite_skewed_key(spark):
    df = spark.range(40_000).selectExpr(
        "id", "'d' AS date", "'M' AS model", "string(least(id, 4000)) AS serial_number"
    )
    packed_df = pack(df.to(subschema(LEADING_COLUMNS).add("id", "long")))
    [result_df] = layout.repartition_selected_rows(
        packed_df, df.filter("id <= 4000").withColumn("wide", lit(False))
    )
    assert re.findall(r"\b(Sort|Exchange)\b", get_executed_plan(result_df)) == [
        "Sort",
        "Exchange",
    ]
    assert result_df.count() == 4001 and largest_partition_share(result_df) < 1.5 / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_running_totals_are_exact_when_group_spans_partitions(spark):
    df = spark.range(9000).selectExpr(
        "id", "if(id % 10 = 0, 'small', 'large') AS size", "id % 7 AS value"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        totals_df = with_running_total(
            df, "so_far", col("value"), [desc("id")], ["size"], total_name="total"
        )
        assert largest_partition_share(totals_df) < 0.5
    for size in ("small", "large"):
        group_rows = sorted(
            totals_df.filter(col("size") == size).collect(), reverse=True
        )
        assert [row.so_far for row in group_rows] == list(
            accumulate(row.value for row in group_rows)
        )
        assert {row.total for row in group_rows} == {group_rows[-1].so_far}


def test_auc_matches_pairwise_definition_across_bigint_range(spark):
    rng = random.Random(5)
    base_scores = [0, 2**16, -(2**16), 2**32, -(2**48), 2**63 - 3, 2 - 2**63]
    samples = [
        (rng.choice(base_scores) + rng.randint(-2, 2), rng.random() < 0.4)
        for _ in range(400)
    ]
    pair_scores = [
        (a > b) + (a == b) / 2
        for a, label_a in samples
        if label_a
        for b, label_b in samples
        if not label_b
    ]
    auc_df = compute_roc_auc(
        spark.createDataFrame(samples, "score bigint, label boolean"),
        "score",
        "label",
        [],
    )
    assert [row.auc for row in auc_df.collect()] == [
        pytest.approx(sum(pair_scores) / len(pair_scores), abs=1e-15)
    ]


def test_staging_tables_use_shared_folder_and_are_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(os.listdir(get_shared_folder(spark)))
    with Workspace(spark, "test") as workspace:
        assert all(
            checkpoint_dir in file
            for file in workspace.stage(spark.range(3), "numbers").inputFiles()
        )
    assert set(os.listdir(checkpoint_dir)) == initial_entries


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
