import re
from collections import defaultdict
from itertools import combinations
from os.path import getsize
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    xxhash64,
)

from platterwatch.llm import edit_similarity, lines, tables
from platterwatch.llm.lines import dedup_lines
from platterwatch.workspace import Workspace
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import assert_same_rows


def word_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        diagonal, row[0] = row[0], i
        for j, right_word in enumerate(right, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left_word != right_word)
            )
    return row[-1]


def reference_dedup(texts, similarity):
    words_by_line = {
        line: re.findall(r"\w+", line.lower())
        for text in texts
        for line in text.split("\n")
    }
    groups = {line: {line} for line in words_by_line}
    for (left, left_words), (right, right_words) in combinations(
        words_by_line.items(), 2
    ):
        if right not in groups[left]:
            if (
                1
                - word_edit_distance(left_words, right_words)
                / max(len(left_words), len(right_words))
                >= similarity - 1e-12
            ):
                groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    seen = set()
    for text in texts:
        unique_lines = []
        for line in text.split("\n"):
            unique_lines += [line] * (line not in seen)
            seen |= groups[line]
        yield "\n".join(unique_lines)


@pytest.mark.parametrize(("similarity", "at_scale"), [(0.8, False), (0.95, True)])
def test_dedup_matches_brute_force(
    spark, rng, monkeypatch, request, similarity, at_scale
):
    if at_scale:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(lines, "TILE_LINES", 3)
    originals = [
        random_text(rng, num_words) for num_words in (1, 7, 8, 14, 25, 40, 60, 80)
    ]
    pool = [
        replace_random_words(rng, line, rng.randint(0, len(line) // 120 + 1))
        for line in originals
        for _ in range(40)
    ]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 8))) for _ in range(100)]
    result = dedup_lines(documents(spark, *texts), similarity)
    assert_same_rows(
        result.select("doc_id", "text"), enumerate(reference_dedup(texts, similarity))
    )


@pytest.mark.parametrize("similarity", [0.8, 0.6, 0.4])
def test_detects_duplicates_at_max_edit_distance_for_all_edit_types(
    spark, rng, similarity
):
    originals, copies = [], []
    for num_words in (10, 11, 14, 15, 20, 50, 100, 147) * 5:
        for edit_types in ("r", "d", "i", "rd", "ri"):
            original = words(rng, num_words)
            edited, num_edits = list(original), int(num_words * (1 - similarity) + 1e-9)
            # Evenly spaced edits leave the fewest word n-grams intact.
            for position in (
                (2 * i + 1) * num_words // (2 * num_edits) for i in range(num_edits)
            ):
                edit_type = rng.choice(edit_types)
                (original if edit_type == "i" else edited)[position] = (
                    f"new{rng.randrange(10**9)}" if edit_type == "r" else ""
                )
            originals.append(" ".join(original))
            copies.append(" ".join(edited))
    result = dedup_lines(
        documents(spark, "\n".join(originals), "\n".join(copies)), similarity
    )
    assert_same_rows(
        result.select("doc_id", "text"), enumerate(["\n".join(originals), ""])
    )


def test_dedup_matches_brute_force_for_lines_sharing_a_passage(spark, rng):
    passage = random_text(rng, 12)
    originals = [f"{random_text(rng, rng.randint(1, 9))} {passage}" for _ in range(50)]
    texts = [
        replace_random_words(rng, line, rng.randint(0, 3)) for line in originals * 3
    ]
    result = dedup_lines(documents(spark, *texts))
    assert_same_rows(
        result.select("doc_id", "text"), enumerate(reference_dedup(texts, 0.8))
    )


def test_detects_short_duplicates_with_one_edit_at_any_position(spark, rng):
    pairs = []
    for num_words in range(5, 10):
        for position in range(num_words):
            for replacement, direction in ((["new"], 1), ([], 1), ([], -1)):
                line = words(rng, num_words)
                pairs.append(
                    (line, line[:position] + replacement + line[position + 1 :])[
                        ::direction
                    ]
                )
    originals, copies = ("\n".join(map(" ".join, side)) for side in zip(*pairs))
    result = dedup_lines(documents(spark, originals, copies))
    assert_same_rows(result.select("doc_id", "text"), enumerate([originals, ""]))


def test_matching_ignores_case_punctuation_and_small_edits_but_not_word_order(spark):
    line = "a b c d e f g h"
    texts = [
        line,
        f"new\n{line.upper().replace(' ', ', ')}!\r\n\n---",
        f"{line} a b\n---",
        f"c c c {line}",
        line[::-1],
    ]
    result = dedup_lines(documents(spark, *texts)).select("doc_id", "text")
    assert_same_rows(
        result, enumerate([line, "new\n\n---", "---", f"c c c {line}", line[::-1]])
    )


def test_removes_most_single_typo_duplicates_and_keeps_distinct_short_lines(spark, rng):
    originals = [random_text(rng, num_words) for num_words in (12, 30, 90) * 100]
    short_lines = [
        *map(str, range(20_000)),
        *(f"chapter {i} begins here" for i in range(3000)),
    ]
    docs = documents(
        spark,
        *map(
            "\n".join,
            [
                originals,
                [replace_random_words(rng, line, 1) for line in originals],
                short_lines,
            ],
        ),
    )
    lines_by_doc = dict(
        dedup_lines(docs).select("doc_id", split("text", "\n")).collect()
    )
    assert (
        lines_by_doc[0] == originals
        and len(lines_by_doc[1]) <= 6
        and lines_by_doc[2] == short_lines
    )


def test_edit_threshold_is_exact_for_long_lines_with_shared_vocabulary(spark, rng):
    line = rng.choices("abcdefgh", k=998) + ["x", "y"]
    huge_line = rng.choices(words(rng, 300), k=300_000)
    at_limit = ["x" if i % 5 == 0 else word for i, word in enumerate(line)]
    over_limit = ["y" if i % 5 == 2 or i == 0 else word for i, word in enumerate(line)]
    docs = documents(
        spark, *map(" ".join, [line, at_limit, over_limit, huge_line, huge_line[::-1]])
    )
    assert sorted(
        row.doc_id for row in dedup_lines(docs, drop_emptied=True).collect()
    ) == [0, 2, 3, 4]


def test_long_line_bounds_agree_with_exact_edit_distance(spark, rng, monkeypatch):
    monkeypatch.setattr(edit_similarity, "PART_WORDS", 7)
    pairs = []
    for _ in range(1500):
        left = right = "".join(
            rng.choices(rng.choice(["ab", "abcdefghij"]), k=rng.randint(1, 60))
        )
        for _ in range(rng.randrange(8)):
            position = rng.randrange(len(right))
            right = (
                right[:position]
                + "".join(rng.choices("abx", k=rng.randint(1, 3)))
                + right[position + rng.randrange(4) :]
            )
        pairs.append(
            (
                left,
                right,
                5 * word_edit_distance(left, right) <= max(len(left), len(right)),
            )
        )
    is_similar = edit_similarity.is_edit_similar(col("one"), col("other"), 0.8)
    assert (
        spark.createDataFrame(pairs, ["one", "other", "similar"])
        .select("one", "other", is_similar)
        .collect()
        == pairs
    )


def test_deduplicates_document_with_many_repeated_lines(spark):
    assert (
        dedup_lines(documents(spark, "one line\nanother\n" * 300_000)).first().text
        == "one line\nanother\n"
    )


def test_preserves_columns_of_edge_case_rows_without_python_udfs(spark, monkeypatch):
    plans, original_stage = [], Workspace.stage

    def record_plan(workspace, df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage(workspace, df, label)

    monkeypatch.setattr(Workspace, "stage", record_plan)
    long_text = edge_case_rows()[4][1]
    docs = documents(
        spark,
        *edge_case_rows(),
        (None, "shared\nown"),
        (5, "shared\nshared"),
        (950, f"{long_text}."),
    )
    result = dedup_lines(docs, drop_emptied=True)
    assert result.columns == docs.columns
    assert_same_rows(
        result,
        [
            (*row, *["extra"] * len(COLLIDING_COLUMN_NAMES))
            for row in [*edge_case_rows(), (None, "own"), (5, "shared")]
        ],
    )
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
    assert dedup_lines(docs.limit(0)).collect() == []


@pytest.fixture
def staged(monkeypatch):
    """Record the row count of each staged table, keyed by label."""
    row_counts = defaultdict(list)
    original_stage = lines.stage

    def record_row_count(workspace, df, label, **metrics):
        table = original_stage(workspace, df, label, **metrics)
        row_counts[label].append(table.count)
        return table

    monkeypatch.setattr(lines, "stage", record_row_count)
    return row_counts


def test_multi_pass_counting_finds_all_duplicates_and_prunes_keys_of_unrelated_lines(
    spark, rng, monkeypatch, staged
):
    monkeypatch.setattr(lines, "MIN_PASS_RUNS", 30_000)
    vocabulary = [f"w{i}" for i in range(40)]
    originals = [" ".join(rng.choices(vocabulary, k=40)) for _ in range(2000)]
    texts = [
        "\n".join(originals),
        "\n".join(replace_random_words(rng, line, 8) for line in originals[:50]),
    ]
    assert_same_rows(
        dedup_lines(documents(spark, *texts)).select("doc_id", "text"),
        enumerate([texts[0], ""]),
    )
    assert len(staged["runs"]) == 3 and sum(staged["entries"]) < 500


def test_avoids_all_pairs_comparison_when_bucket_leader_only_quotes_the_cluster(
    spark, rng, monkeypatch, staged
):
    monkeypatch.setattr(lines, "FEW_PAIRS", 100)
    passage_a = random_text(rng, 30)
    passage_b = random_text(rng, 30)
    cluster_a, cluster_b = (
        [f"{text} {i}" for i in range(200)] for text in (passage_a, passage_b)
    )
    texts = [f"{passage_a} {passage_b}", "\n".join(cluster_a), "\n".join(cluster_b)]
    result = dedup_lines(documents(spark, *texts)).select("doc_id", "text")
    assert_same_rows(result, enumerate([texts[0], cluster_a[0], cluster_b[0]]))
    assert staged["peers"] and sum(staged["pairs"]) < 2000


def test_signatures_prune_candidate_pairs_for_lines_of_few_repeated_words(
    spark, rng, monkeypatch, staged
):
    monkeypatch.setattr(lines, "MIN_PASS_BYTES", 1)
    originals = [
        " ".join(f"w{word_id}" for word_id in word_ids for _ in range(30))
        for word_ids in combinations(range(9), 3)
    ]
    texts = [
        "\n".join(originals),
        "\n".join(replace_random_words(rng, line, 18) for line in originals),
    ]
    assert_same_rows(
        dedup_lines(documents(spark, *texts)).select("doc_id", "text"),
        enumerate([texts[0], ""]),
    )
    assert sum(staged["pairs"]) < 500


def test_blocking_keys_use_full_corpus_counts_without_sampling(
    spark, rng, monkeypatch, staged
):
    texts = [random_text(rng, 12) for _ in range(6000)]
    docs = documents(spark, *texts, replace_random_words(rng, texts[-1], 2))
    monkeypatch.setattr(
        type(docs), "sample", lambda *_, **__: pytest.fail("The texts were sampled.")
    )
    assert_same_rows(
        dedup_lines(docs).select("doc_id", "text"), enumerate([*texts, ""])
    )
    assert staged["compared"] == [2]


def test_large_signature_and_encoded_line_tables_are_not_broadcast(
    spark, rng, monkeypatch
):
    broadcast_sizes = []
    original_lookup = tables.StagedTable.lookup

    def record_broadcast_size(table, *columns):
        lookup_df = original_lookup(table, *columns)
        if (
            "strategy=broadcast"
            in lookup_df._jdf.queryExecution().analyzed().toString()
        ):
            broadcast_sizes.append(table.size)
        return lookup_df

    monkeypatch.setattr(tables.StagedTable, "lookup", record_broadcast_size)
    originals = [random_text(rng, 20) for _ in range(11_000)]
    texts = [
        "\n".join(originals),
        "\n".join(replace_random_words(rng, line, 1) for line in originals),
    ]
    assert_same_rows(
        dedup_lines(documents(spark, *texts)).select("doc_id", "text"),
        enumerate([texts[0], ""]),
    )
    assert 0 < max(broadcast_sizes) <= 2 << 20


def test_candidate_pairs_just_below_threshold_are_not_staged(spark, rng, staged):
    passage = random_text(rng, 40)
    prefix_words = [f"w{i}" for i in range(30)]
    originals = [
        f"{' '.join(rng.sample(prefix_words, len(prefix_words)))} {passage}"
        for _ in range(300)
    ]
    texts = [
        "\n".join(originals),
        "\n".join(replace_random_words(rng, line, 14) for line in originals[:40]),
    ]
    assert_same_rows(
        dedup_lines(documents(spark, *texts)).select("doc_id", "text"),
        enumerate([texts[0], ""]),
    )
    assert sum(staged["pairs"] + staged["met"]) < 3000


def test_dedup_matches_brute_force_for_large_bucket_of_encoded_and_unencoded_lines(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(lines, "PART_WORDS", 20)
    passage = random_text(rng, 12)
    texts = [
        f"{' '.join(rng.choices('abcdefgh', k=rng.randint(7, 10)))} {passage}"
        for _ in range(120)
    ]
    result = dedup_lines(documents(spark, *texts))
    assert_same_rows(
        result.select("doc_id", "text"), enumerate(reference_dedup(texts, 0.8))
    )


def count_shuffled_rows(plan):
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_ngram_counting_does_not_shuffle_one_row_per_ngram(spark, rng, monkeypatch):
    shuffled_row_counts = []
    original_stage = Workspace.stage

    def record_shuffled_rows(workspace, df, label):
        if label == "runs":
            df.collect()
            shuffled_row_counts.append(
                count_shuffled_rows(df._jdf.queryExecution().executedPlan())
            )
        return original_stage(workspace, df, label)

    monkeypatch.setattr(Workspace, "stage", record_shuffled_rows)
    originals = [random_text(rng, 50) for _ in range(1000)]
    texts = ["\n".join(originals), replace_random_words(rng, originals[0], 10)]
    assert_same_rows(
        dedup_lines(documents(spark, *texts)).select("doc_id", "text"),
        enumerate([texts[0], ""]),
    )
    assert 0 < sum(shuffled_row_counts) < 500


def test_dedup_matches_brute_force_for_lines_spanning_multiple_ids(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(lines, "OFFSET_BITS", 4)
    originals = {
        num_words: random_text(rng, num_words)
        for num_words in (14, 15, 16, 17, 31, 32, 33, 70)
    }
    texts = [
        replace_random_words(rng, line, num_edits)
        for num_words, line in originals.items()
        for num_edits in (0, num_words // 5, num_words // 2)
    ]
    result = dedup_lines(documents(spark, *texts))
    assert_same_rows(
        result.select("doc_id", "text"), enumerate(reference_dedup(texts, 0.8))
    )


def test_hash_words_tokenizes_unicode_letters_marks_and_digits(spark, rng):
    alphabet = "aZ7 ,_\t\u00a0é\u0301Σİ中\u0663½\U0001d400\U0001f600"
    texts = ["".join(rng.choices(alphabet, k=i % 40)) for i in range(400)]
    df = spark.createDataFrame(
        [(text,) for text in [*texts, None, "aé " * 100_000]], "line string"
    )
    expected = transform(
        regexp_extract_all(lower("line"), lit(r"[\p{L}\p{M}\p{N}]+"), 0),
        lambda w: xxhash64(w),
    )
    assert df.where(~lines.hash_words(col("line")).eqNullSafe(expected)).isEmpty()


def test_hash_words_splits_latin_text_only_on_non_alphanumeric_characters(spark):
    df = spark.createDataFrame(
        [(f"a{chr(code_point)}b",) for code_point in range(0x250)], "line string"
    )
    expected = regexp_extract_all(lower("line"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    assert df.where(
        lines.hash_words(col("line"), lambda word: word) != expected
    ).isEmpty()


def test_staged_lines_use_about_four_bytes_per_word_and_spark_conf_is_restored(
    spark, rng, monkeypatch
):
    sizes, original_stage = {}, Workspace.stage

    def record_size(workspace, df, label):
        staged_df = original_stage(workspace, df, label)
        sizes[label] = sum(
            getsize(urlparse(file).path) for file in staged_df.inputFiles()
        )
        return staged_df

    monkeypatch.setattr(Workspace, "stage", record_size)
    originals = [
        " ".join(f"w{line_no}x{position}" for position in range(200))
        for line_no in range(500)
    ]
    texts = ["\n".join(originals), replace_random_words(rng, originals[0], 40)]
    original_conf = spark.conf.getAll
    assert_same_rows(
        dedup_lines(documents(spark, *texts)).select("doc_id", "text"),
        enumerate([texts[0], ""]),
    )
    assert sizes["lines"] < 4.5 * 200 * 500
    assert spark.conf.getAll == original_conf


def test_ceil_log2_rounds_up(spark):
    result = spark.range(2, 300).select("id", lines._ceil_log2(col("id")))
    assert_same_rows(result, [(n, (n - 1).bit_length()) for n in range(2, 300)])
