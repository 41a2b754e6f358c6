"""End-to-end tests for the corpus pipeline. The toxic term used here is made up."""

import corpus_pipeline
from platterwatch.llm.pieces import Vocabulary
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows


def write_data_folder(spark, folder, rows, labels, benchmark_items):
    documents(spark, *rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_filters_its_target_and_preserves_clean_and_edge_case_rows(
    spark, tmp_path, rng, monkeypatch
):
    clean_rows = [(doc_id, random_text(rng, 40)) for doc_id in range(60)]
    toxic_rows = [
        (doc_id, f"{random_text(rng, 20)} snorkpudding") for doc_id in range(60, 80)
    ]
    benchmark_text = random_text(rng, 15)
    unique_line = random_text(rng, 12)
    dirty_rows = [
        (100, f"{unique_line}\n{clean_rows[0][1].upper()}"),
        (101, clean_rows[1][1]),
        (102, clean_rows[2][1].replace(" ", "\n", 20)),
        (103, f"{random_text(rng, 30)} {benchmark_text}"),
        (104, f"snorkpuding {random_text(rng, 30)}"),
    ]
    labels = [(doc_id, int(doc_id >= 60)) for doc_id in range(80)]
    folder = write_data_folder(
        spark,
        tmp_path,
        [*clean_rows, *toxic_rows, *dirty_rows, *edge_case_rows()],
        labels,
        [(0, benchmark_text)],
    )
    stage_outputs = {}
    original_stage = corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda *args: stage_outputs.setdefault(args[2], original_stage(*args)),
    )

    tokens_df = corpus_pipeline.run(spark, folder)
    decoded_df = tokens_df.select("doc_id", Vocabulary.load().decode("token_ids"))
    assert_same_rows(
        decoded_df,
        [
            *clean_rows,
            (100, unique_line),
            *((doc_id, text or "") for doc_id, text in set(edge_case_rows())),
        ],
    )
    filtered_dfs = [table.rows for table in stage_outputs.values()][:-1]
    remaining_ids = [
        sorted(row.doc_id for row in df.filter("doc_id BETWEEN 100 AND 199").collect())
        for df in filtered_dfs
    ]
    assert remaining_ids == [[100, 101, 102, 103], [100, 102, 103], [100, 103], [100]]
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    assert all(
        df.schema == schema and df.filter("n_chars != length(text)").isEmpty()
        for df in filtered_dfs
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
