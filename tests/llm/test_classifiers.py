"""Tests for the toxicity and quality classifiers. All insults and low-quality text are synthetic."""

import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from platterwatch.llm import classifier, quality, queries
from platterwatch.llm.quality import fit_quality
from platterwatch.llm.subwords import SgdConfig, predict_probability, train
from platterwatch.llm.toxicity import drop_toxic, fit_toxicity
from platterwatch.workspace import Workspace
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows

INSULTS = ["grumbleworth", "snorkpudding", "dribblefax"]


def labels(spark, *rows):
    return spark.createDataFrame(
        [(*row, row[1]) for row in rows], "doc_id long, toxic int, quality int"
    )


def test_detects_unseen_misspellings_and_insults_in_long_text(spark, rng):
    texts = [
        f"{random_text(rng, rng.randint(5, 400))} {rng.choice(INSULTS) if n % 4 == 0 else ''}"
        for n in range(240)
    ]
    model = fit_toxicity(
        documents(spark, *texts),
        labels(spark, *((n, int(n % 4 == 0)) for n in range(240))),
    )
    unseen_texts = [
        "you grumbelworth",
        "SNORKPUDING!",
        "dribbblefax",
        f"{random_text(rng, 3000)} dribblefax",
        random_text(rng, 3000),
        "",
    ]
    scored_df = model.score(documents(spark, *unseen_texts)).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 1, 1, 0, 0]


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_scores_depend_only_on_text_for_edge_case_rows_and_labels(spark, fit):
    docs_df = documents(spark, *edge_case_rows())
    model = fit(
        docs_df,
        labels(
            spark,
            (900, 0),
            (903, None),
            (905, 7),
            (None, 1),
            (907, 0),
            (907, 1),
            (1, 1),
        ),
    )
    scored_rows = model.score(docs_df).collect()
    assert sorted(str(row.doc_id) for row in scored_rows) == sorted(
        str(doc_id) for doc_id, _ in edge_case_rows()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (900, 901, 902)}) == 1
    assert model.score(docs_df.limit(0)).collect() == []


def test_empty_labels_give_neutral_scores_and_drop_no_rows(spark):
    docs_df = documents(spark, "one", None, "one")
    assert_same_rows(
        fit_quality(docs_df.limit(0), labels(spark)).score(docs_df),
        [(doc_id, 0.5, 1) for doc_id in range(3)],
    )
    assert_same_rows(drop_toxic(docs_df, labels(spark)), docs_df.collect())


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark, rng):
    docs_df = documents(spark, *(random_text(rng, 10) for _ in range(200)))
    labels_df = labels(spark, *((n, n % 2) for n in range(200)))

    def collect_sample(df, max_rows, max_bytes):
        sampled_texts = []

        def featurize_spy(texts):
            sampled_texts.extend(texts.to_pylist())
            return quality._featurize(texts)

        classifier.fit(
            df,
            featurize_spy,
            quality._FEATURE_COUNT,
            max_rows,
            max_bytes,
            SgdConfig(steps=1),
        )
        return sampled_texts

    with Workspace(spark, "test") as workspace:
        examples_df = classifier.build_labelled_texts(
            workspace, docs_df, labels_df, "toxic"
        ).rows
        assert len(collect_sample(examples_df, 30, 10**6)) == 30
        assert (
            1900 < len("".join(collect_sample(examples_df, 100, 2000)).encode()) <= 2000
        )
        assert collect_sample(examples_df, 30, 10**6) == collect_sample(
            examples_df.repartition(5), 30, 10**6
        )


def test_score_matches_softmax_over_mean_embedding():
    texts = pa.array(["good plain words", "BUY!! NOW!! NOW!!", ""])
    model = train(
        [(quality._featurize(texts), np.array([1, 0, 0]))],
        quality._FEATURE_COUNT,
        SgdConfig(steps=3),
    )
    features = quality._featurize(texts)
    mean_embeddings = np.column_stack(
        [features.average(dimension) for dimension in model.embeddings.T]
    )
    exp_logits = np.exp(mean_embeddings @ model.output + model.bias)
    assert predict_probability(features, model.log_odds()) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-5
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_is_high_for_both_classes(spark, sample_data, job, label):
    data_dir = sample_data / "sf0.1"
    scored_df = (
        job(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    recall_by_class = dict(
        scored_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert min(recall_by_class.values()) > 0.85 and max(recall_by_class.values()) > 0.98


@pytest.mark.parametrize(
    ("job", "fold"),
    [(queries.toxicity_scores, (0, 5)), (queries.quality_scores, (1, 3))],
)
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, rng, job, fold):
    docs_df = documents(
        spark, *(f"{random_text(rng, 5)} {INSULTS[0] * (n % 2)}" for n in range(40))
    ).select("doc_id", "text")
    labels_df = labels(spark, *((n, n % 2) for n in range(40)))
    flipped_label = when(queries.in_fold(*fold), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    for name, df in {
        "true": labels_df,
        "false": labels_df.withColumns(
            {"toxic": flipped_label, "quality": flipped_label}
        ),
    }.items():
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert_same_rows(
        job(spark, tmp_path / "true"), job(spark, tmp_path / "false").collect()
    )


def test_releases_memory_after_training_data_is_garbage_collected(
    spark, rng, monkeypatch
):
    feature_refs = []
    alive_at_release = []
    original_release = classifier._release_freed_memory

    def train_spy(batches, *args):
        feature_refs.extend(weakref.ref(features) for features, _ in batches)
        return train(batches, *args)

    def release_spy():
        alive_at_release.extend(ref() is not None for ref in feature_refs)
        original_release()

    monkeypatch.setattr(classifier, "train", train_spy)
    monkeypatch.setattr(classifier, "_release_freed_memory", release_spy)
    fit_quality(
        documents(spark, random_text(rng, 9), random_text(rng, 9)),
        labels(spark, (0, 0), (1, 1)),
    )
    assert alive_at_release == [False]
