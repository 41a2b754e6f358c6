from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, expr, lit

from platterwatch.llm.fingerprints import (
    compare_documents,
    edit_distance,
    compute_fingerprint,
    compare_fingerprints,
)
from tests.llm.support import documents, edge_case_rows, random_text


def fingerprint_similarity(left, right):
    return compare_fingerprints(
        compute_fingerprint(left.encode()), compute_fingerprint(right.encode())
    )


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
def test_edit_distance_matches_recursive_reference(left, right):
    @cache
    def distance(i, j):
        if not i or not j:
            return i + j
        return (
            distance(i - 1, j - 1)
            if left[i - 1] == right[j - 1]
            else 1 + min(distance(i - 1, j), distance(i, j - 1))
        )

    assert edit_distance(left, right) == distance(len(left), len(right))


@pytest.mark.parametrize("length", [40, 500, 30_000])
def test_similarity_decreases_with_edit_size_regardless_of_position(rng, length):
    text = random_text(rng, length)
    unrelated_text = random_text(rng, length)
    edit_size = len(text) // 3
    assert (
        fingerprint_similarity(text, text) == 1
        and fingerprint_similarity(text, unrelated_text) == 0
    )
    assert (
        0.85 < fingerprint_similarity(text, f"new {text}") < 1
        and 0.85 < fingerprint_similarity(text, f"{text} new") < 1
    )
    assert (
        0.5
        < fingerprint_similarity(text, text[:-edit_size] + unrelated_text[:edit_size])
        < 0.85
    )


def test_only_adjacent_block_sizes_are_compared():
    assert (
        compare_fingerprints("3:AAAA:abcdefgh", "6:abcdefgX:BB")
        == compare_fingerprints("6:abcdefgX:BB", "3:AAAA:abcdefgh")
        == 7 / 8
    )
    assert compare_fingerprints("3:abcdefgh:abcdefgh", "12:abcdefgh:abcdefgh") == 0


@pytest.mark.parametrize(
    "unit", ["x", "\0", "ab cd ef gh ij kl mn op ", "".join(map(str, range(300)))]
)
def test_fingerprint_length_is_bounded_for_repetitive_text(unit):
    assert len(compute_fingerprint(unit.encode() * (500_000 // len(unit)))) < 300


def test_compares_edge_case_rows_with_revision_and_referenced_document(spark):
    referenced_id = expr(
        "CASE doc_id WHEN 900 THEN 901 WHEN 904 THEN 907 WHEN 905 THEN 1 END"
    )
    docs_df = documents(spark, *edge_case_rows()).withColumns(
        {"revision": concat("text", lit("!")), "other": referenced_id}
    )
    rows = compare_documents(docs_df, "revision", "other", carried=["score"]).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.near_revision <= 1 and row.carried.score == "extra" for row in rows
    )
    assert by_id[900][:5] == (900, "3::", "3::", 1.0, 1.0)
    assert (
        by_id[904].fingerprint == compute_fingerprint(edge_case_rows()[4][1].encode())
        and by_id[904].near_revision > 0.9
    )
    assert (by_id[904].near_other, by_id[905].near_other, by_id[None].near_other) == (
        0,
        None,
        None,
    )
    assert compare_documents(docs_df.limit(0), "revision", "other").collect() == []
