from itertools import combinations

import numpy as np
import pytest

from platterwatch.llm import near_duplicates as module
from platterwatch.llm import queries, setsketch
from platterwatch.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_rows,
    reference_tokenize,
    random_text,
    words,
)
from tests.support import assert_same_rows, run_sql


def reference_duplicate_groups(texts):
    tokenized = [reference_tokenize(text) for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}
        for tokens in tokenized
    ]
    roots = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def sketches(*sets):
    return setsketch.compute_sketches(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )


@pytest.fixture
def hashes():
    return np.random.default_rng(1).integers(0, 2**64, (200, 400), np.uint64)


def test_merged_sketches_equal_sketch_of_union(hashes):
    left, right, union, empty = sketches(
        hashes[0, :1], hashes[0, 1:], hashes[0], hashes[0, :0]
    )
    assert (
        (setsketch.merge(left, right) == union).all() and left.all() and not empty.any()
    )


@pytest.mark.parametrize(
    ("one", "other", "similarity"),
    [(slice(350), slice(50, 400), 0.75), (slice(200), slice(80, 400), 0.3)],
)
def test_jaccard_estimate_is_accurate_and_rejects_only_dissimilar_sets(
    hashes, one, other, similarity
):
    sizes = (np.full(len(hashes), len(hashes[0, subset])) for subset in (one, other))
    estimates, evidence = setsketch.estimate_jaccard(
        sketches(*hashes[:, one]), sketches(*hashes[:, other]), *sizes, 0.75
    )
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.01)
        and estimates.std() < 0.035
    )
    assert ((evidence < module.EVIDENCE_THRESHOLD) == (similarity >= 0.75)).all()


@pytest.mark.parametrize("at_scale", [False, True])
def test_groups_near_threshold_match_brute_force(
    spark, rng, monkeypatch, request, at_scale
):
    if at_scale:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(module, "TILE_SHINGLES", 8000)
    original = random_text(rng, 120)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    boundary_words = words(rng, 8)
    texts = [
        *(replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(120)),
        *(f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(60)),
        *chain,
        *(" ".join(boundary_words[:num_words]) for num_words in (8, 7, 6, 4, 3)),
        *(None, "", " ", "a b", "A\tB\n", "b a", "É", "é", "a\N{NO-BREAK SPACE}b"),
    ]
    rng.shuffle(texts)
    assert_same_rows(
        near_duplicates(documents(spark, *texts)), reference_duplicate_groups(texts)
    )


def test_large_cluster_spanning_threshold_skips_tiled_comparison(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(module, "_tile_links", None)
    original = words(rng, 100)

    def make_variant(doc_id):
        positions = rng.sample(range(4, 95, 5), 1 + doc_id % 3)
        return " ".join(
            f"own{doc_id}" if i in positions else word
            for i, word in enumerate(original)
        )

    groups_df = near_duplicates(
        documents(spark, *map(make_variant, range(3000)), " ".join(original))
    )
    assert sorted(row.doc_id for row in groups_df.filter("kept").collect()) == [
        0,
        *range(2, 3000, 3),
    ]


def test_keeps_one_row_per_group_with_edge_case_rows(spark, rng):
    long_text = edge_case_rows()[4][1]
    shared_text = random_text(rng, 50)
    duplicates = [
        (None, shared_text),
        (None, shared_text.upper().replace("É", "é").replace("Ü", "ü")),
        (8, shared_text),
        (999, replace_random_words(rng, long_text, 9)),
    ]
    docs = documents(spark, *edge_case_rows(), *duplicates)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [*set(edge_case_rows()), (8, shared_text)]
    )
    dropped_df = (
        near_duplicates(docs).filter("NOT kept").select("doc_id", "component_id")
    )
    assert_same_rows(dropped_df, [(None, 8), (None, 8), (999, 904)])


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(documents(spark)).collect() == []


def test_job_matches_sql_definition(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    job = queries.near_duplicate_groups
    columns, expected = run_sql(data_dir, queries.get_sql_definition(job))
    result = job(spark, data_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)
