import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platterwatch.llm import contamination
from platterwatch.llm.contamination import decontaminate, find_leaks, flag_contaminated
from platterwatch.llm.tiling import RollingHashSequence, find_greedy_tiles
from platterwatch.llm.words import mix64
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import assert_same_rows


def benchmark(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").selectExpr(
        "*", "0 AS doc_id", "0 AS item"
    )


def reference_greedy_tiling(item, text, min_match):
    """Tile by brute force: repeatedly find the longest common token run and mask it in both sequences."""
    item, text, tiles = [*item, object()], [*text, object()], []
    while True:
        starts = (
            (i, j)
            for i, item_token in enumerate(item)
            for j, text_token in enumerate(text)
            if item_token == text_token
        )
        matches = (
            (i, j, next(n for n in range(len(item)) if item[i + n] != text[j + n]))
            for i, j in starts
        )
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return sorted(tiles)
        item[i : i + length], text[j : j + length] = [object()] * length, [
            object()
        ] * length
        tiles.append((i, j, length))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.lists(st.integers(1, 3), max_size=50),
    st.integers(1, 4),
)
def test_greedy_tiling_matches_reference_implementation(item, text, min_match):
    hashed_sequences = (
        RollingHashSequence(mix64(np.array(tokens, np.uint64)))
        for tokens in (item, text)
    )
    assert find_greedy_tiles(*hashed_sequences, min_match) == reference_greedy_tiling(
        item, text, min_match
    )


@pytest.mark.parametrize("at_scale", [False, True])
def test_find_leaks_matches_brute_force_pairwise_tiling(
    spark, rng, monkeypatch, request, at_scale
):
    if at_scale:
        request.getfixturevalue("no_broadcasts")
        for name, value in {
            "COMMON_SEED_ITEMS": 2,
            "MAX_FILTER_WORDS": 2,
            "SHELF_BYTES": 500,
        }.items():
            monkeypatch.setattr(contamination, name, value)
    template = random_text(rng, 9)
    items = [f"{template} {random_text(rng, rng.randint(3, 25))}" for _ in range(12)]
    passages = [
        replace_random_words(rng, item, rng.randint(0, 6)) for item in items * 4
    ]
    texts = [
        " ".join(
            [
                random_text(rng, 9),
                *rng.sample(passages, rng.randint(0, 2)),
                random_text(rng, 9),
            ]
        )
        for _ in range(50)
    ]
    reference_matches = [
        (doc_id, item_id, sum(tile[2] for tile in tiles) / len(item.split()), tiles)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (tiles := reference_greedy_tiling(item.split(), text.split(), 4))
    ]
    leaks_df = find_leaks(
        documents(spark, *texts), benchmark(spark, *enumerate(items))
    ).rows.drop("text_key")
    assert sorted(leaks_df.collect()) == [
        match for match in reference_matches if match[2] >= 0.5
    ]


def test_flags_reordered_and_reformatted_items_but_not_repeated_fragments(spark, rng):
    item = words(rng, 20)
    texts = [
        item[15:] + ["and"] + item[5:15] + item[:5],
        [f"“{word.upper()}” -" for word in item],
        item[:10],
        item[:9] * 5,
    ]
    flagged_df = flag_contaminated(
        documents(spark, *map(" ".join, texts)),
        benchmark(spark, (4, " ".join(item)), (3, " ".join(item))),
    )
    assert_same_rows(
        flagged_df.drop("tiles"),
        [
            (0, True, 2, 3, 1.0),
            (1, True, 2, 3, 1.0),
            (2, True, 2, 3, 0.5),
            (3, False, 0, None, 0.0),
        ],
    )


def test_decontaminate_keeps_edge_case_rows_and_drops_long_text_with_trailing_leak(
    spark, rng
):
    item = random_text(rng, 12)
    benchmark_df = benchmark(
        spark, (None, item), (None, item), (1, None), (2, ""), (3, "x" * 50_000)
    )
    clean_df = documents(spark, *edge_case_rows())
    docs_df = clean_df.union(
        documents(
            spark,
            (None, item),
            (907, item),
            (907, item),
            (1, f"{random_text(rng, 60_000)} {item}"),
        )
    )
    assert_same_rows(decontaminate(docs_df, benchmark_df), clean_df.collect())
    assert decontaminate(docs_df, benchmark(spark)).count() == docs_df.count()
    assert flag_contaminated(docs_df.limit(0), benchmark_df).collect() == []
    assert {
        row.n_items for row in flag_contaminated(docs_df, benchmark_df).collect()
    } == {0, 1}
