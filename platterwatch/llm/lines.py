"""Exact and near-duplicate line removal across a corpus, using only DataFrame functions.

Texts are split into lines on line feeds. Each line is **normalised** to its words: lowercased sequences of letters,
marks and digits. Two lines **match** if their edit similarity, one minus the word-level Levenshtein distance
divided by the longer line's word count, reaches the threshold.

Only lines that share a blocking key are compared, and any two matching lines are guaranteed to share one. A line's
keys are its rarest word **n-grams** (``runs`` in column names), counted over all lines. Prefix filtering selects
n-grams, rarest first, until the allowed edits cannot break them all, so the rarest n-gram that two matching lines
share is a key of both. For most lines these n-grams are all unique, so no comparison is needed.

Lines short enough to allow at most one edit may have no rare n-gram. They are keyed on their full word sequence
and its single-word deletions instead.

Exact duplicates are first collapsed by a 64-bit hash, so a line that appears in a third of the corpus
costs only one row per task.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    array_union,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    expr,
    first,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    log2,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
)

from platterwatch.llm import buckets
from platterwatch.llm.documents import (
    DOC_KEY,
    doc_join_condition,
    doc_key_columns,
    dedup_order,
)
from platterwatch.llm.edit_similarity import (
    PART_WORDS,
    allowed_edits,
    is_edit_similar,
    spelling,
)
from platterwatch.llm.graph import ConnectedComponents
from platterwatch.llm.repeats import (
    SMALL_ROW_GROUP_OPTIONS,
    repeat_detection_conf,
    repeats,
    with_hot_hash_counts,
)
from platterwatch.llm.tables import StagedTable, stage, compute_task_count
from platterwatch.operators.joins import quoted
from platterwatch.session import settings
from platterwatch.workspace import Workspace, spread

TILE_LINES = 1000
# Shuffling all n-grams at once would use several times the disk space of the texts, so they are counted in passes.
MAX_RUN_PASSES = 3
MIN_PASS_RUNS = 10_000_000
# Candidate pairs are verified in passes for the same reason.
MAX_PASSES = 6
MIN_PASS_BYTES = 128 << 20
# An n-gram's position packs its line's number with this many offset bits. Longer lines span several numbers.
OFFSET_BITS = 10
# Up to this many pairs, comparing them directly is faster than sampling more leaders.
FEW_PAIRS = 1_000_000
# Larger buckets are hot: their pairs far outnumber their lines, so they are compared in the join, not materialised.
HOT_BUCKET_LINES = 32
# That replicates a line once per hot bucket. Above this many buckets, materialising its distinct pairs is cheaper.
MAX_HOT_BUCKETS = 16

_WORD_MASK_COLUMNS = [f"word_bits_{number}" for number in range(4)]
_HEAVY_MASK_COLUMNS = [f"heavy_bits_{number}" for number in range(4)]
_SIGNATURE_COLUMNS = [
    "n_words",
    "heavy_words",
    *_WORD_MASK_COLUMNS,
    *_HEAVY_MASK_COLUMNS,
]
_LATIN_ALPHANUMERICS = "".join(filter(str.isalnum, map(chr, range(256))))

# The staging tables hold hashes, which gain little from dictionary encoding, statistics or high compression levels.
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
    # The legacy format writes array elements without wrapping each in a group.
    "spark.sql.parquet.writeLegacyFormat": "true",
}


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, drop_emptied: bool = False
) -> DataFrame:
    """Keep one occurrence per connected component of matching lines, and remove the others from their texts.

    Returns all input columns; only ``text`` changes. The occurrence kept is the first in the document with the
    smallest id; null ids sort last, and a hash of the text breaks ties between equal ids. Rows with the same id
    and text are treated as one document and get the same result. Lines without words are always kept, so null
    and empty texts are unchanged, as is an empty table. Lines are compared in full, regardless of length.
    With ``drop_emptied``, rows that had lines removed and contain only whitespace afterwards are dropped.
    """
    removals = repeated_lines(docs, similarity).lookup()
    is_unchanged = removals["line_nos"].isNull()
    text = when(is_unchanged, docs["text"]).otherwise(
        _remove_lines(docs["text"], removals["line_nos"])
    )
    joined = docs.join(removals, doc_join_condition(removals, docs), "left")
    if drop_emptied:
        joined = joined.filter(is_unchanged | text.rlike(r"\S"))
    return joined.select(
        *(
            text.alias(name) if name.lower() == "text" else docs[quoted(name)]
            for name in docs.columns
        )
    )


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> StagedTable:
    """Return the ``DOC_KEY`` of each document that ``dedup_lines`` changes, and the 0-based ``line_nos`` to remove."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}."
        )
    spark = docs.sparkSession
    line_array = split("text", "\n")
    non_empty_lines = docs.select(explode(line_array).alias("line")).filter(
        "line != ''"
    )
    occurrences = non_empty_lines.withColumn("node", xxhash64("line"))
    with Workspace(spark, "lines") as workspace, settings(
        spark, _PLAIN_PARQUET_OPTIONS
    ):
        lines = _build_distinct_lines(workspace, occurrences)
        components = _find_line_components(
            workspace,
            lines,
            _build_bucket_entries(workspace, lines, similarity),
            similarity,
        )
        roots = components.roots.rows
        near_duplicates = roots.select(
            explode(array("node", "root")).alias("node"), "root"
        )
        exact_duplicates = lines.rows.filter("copies > 1 AND n_words > 0").select(
            "node", col("node").alias("root")
        )
        groups = stage(
            workspace,
            near_duplicates.union(exact_duplicates)
            .groupBy("node")
            .agg(F.min("root").alias("root")),
            "groups",
        )
        # The lambda keeps this step out of the generated per-line loop, which would rehash the text for every line.
        hashed_docs = docs.select(
            *doc_key_columns(),
            transform(line_array, lambda line: xxhash64(line)).alias("nodes"),
        )
        numbered_lines = hashed_docs.select(
            *DOC_KEY, posexplode_outer("nodes").alias("line_no", "node")
        )
        matched_lines = numbered_lines.join(groups.lookup(), "node").select(
            "root", dedup_order("line_no").alias("place")
        )
        positions = stage(workspace, matched_lines, "places").rows
        first_positions = stage(
            workspace,
            positions.groupBy("root").agg(F.min("place").alias("first")),
            "firsts",
        )
        duplicates = (
            positions.join(first_positions.sparing_driver().lookup(), "root")
            .filter("place > first")
            .select("place.*")
        )
        removals = duplicates.groupBy(*DOC_KEY).agg(
            sort_array(collect_set("line_no")).alias("line_nos")
        )
        return stage(Workspace(spark, "repeated-lines"), removals, "cuts")


def hash_words(line: Column, hash_fn: Callable[[Column], Column] = xxhash64) -> Column:
    """Return the hashes of a line's normalised words, in order."""
    # Regex matches and Unicode category tests are expensive, so match whole phrases and try literal characters first.
    phrase_pattern = rf"(?:[ {_LATIN_ALPHANUMERICS}]+|[\p{{L}}\p{{M}}\p{{N}}]+)++"
    phrases = regexp_extract_all(lower(line), lit(phrase_pattern), 0)
    words = array_remove(split(array_join(phrases, " "), " "), "")
    return transform(words, lambda word: hash_fn(word))


def _short_hash(word: Column) -> Column:
    """Hash a word to 32 bits. That is more than ``spelling`` uses, and key collisions only add candidate pairs."""
    return shiftright(xxhash64(word), 32).cast("int")


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    # Bind the split text to a lambda argument so that it is evaluated once, not once per line.
    return transform(array(split(text, "\n")), join_remaining)[0]


def _last_piece_index() -> Column:
    """Return how many extra numbers a line spans. A line has at most ``n_words + 1`` n-grams."""
    return shiftright("n_words", OFFSET_BITS)


def _build_distinct_lines(workspace: Workspace, occurrences: DataFrame) -> StagedTable:
    """Stage each ``node`` with its ``copies``, ``words``, ``n_words`` and a ``number`` below the ``numbers`` measure."""
    distinct_lines = occurrences.groupBy("node").agg(
        F.count("*").alias("copies"), first("line").alias("line")
    )
    tokenised = distinct_lines.select(
        "node", "copies", hash_words(col("line"), _short_hash).alias("words")
    )
    pieces = tokenised.withColumn("n_words", size("words")).withColumn(
        "piece", explode_outer(sequence(lit(0), _last_piece_index()))
    )
    # The lower 33 bits of the id are the row index within the partition.
    indexed = pieces.withColumns(
        {"part": spark_partition_id(), "row": monotonically_increasing_id() % (1 << 33)}
    )
    last_row = col("row") + _last_piece_index()
    measures = {
        "n_words": F.sum("n_words"),
        "parts": F.max("part") + 1,
        "part_rows": F.max(last_row) + 1,
    }
    with settings(workspace.spark, SMALL_ROW_GROUP_OPTIONS):
        lines = stage(
            workspace, indexed.filter("piece = 0").drop("piece"), "lines", **measures
        )
    n_words, n_partitions, max_partition_rows = (
        lines.measures[name] or 0 for name in measures
    )
    numbered = lines.rows.withColumn(
        "number", col("part").cast("long") * max_partition_rows + col("row")
    )
    totals = {"n_words": n_words, "numbers": n_partitions * max_partition_rows}
    return StagedTable(numbered.drop("part", "row"), lines.count, lines.size, totals)


def _choose_ngram_width(similarity: float) -> int:
    """Return the n-gram width: four words, or fewer if the allowed edits could break all of a line's n-grams."""
    if similarity >= 0.8:
        return 4
    return max((width for width in (2, 3) if width * (1 - similarity) < 1), default=1)


def _ngram_start_bounds(width: int) -> tuple[Column, Column]:
    """Return the start offsets of a line's first and last n-gram. Above width 1, both ends are padded by one word."""
    padding = min(1, width - 1)
    return lit(-padding), col("n_words") - width + padding


def _ceil_log2(frequency: Column) -> Column:
    """Return ``ceil(log2(frequency))`` for a count above one. Most counts are small, where comparisons are faster."""
    small_cases = (when(frequency <= 1 << level, level) for level in range(1, 7))
    return coalesce(*small_cases, ceil(log2(frequency)))


def _find_shared_ngrams(
    workspace: Workspace, lines: StagedTable, line_filter: Column, width: int
) -> DataFrame:
    """Return, per line ``number``, the n-grams (``runs``) shared with another selected line, and their ``buckets``.

    Each n-gram is packed with its level in the upper 32 bits and its offset from the line's first n-gram in the
    lower. The level is the rounded-up log2 of its count, and is also stored in the lowest six bits of its bucket.
    N-grams that occur in the same lines share a bucket, so a common passage produces only one.
    """
    first_start, last_start = _ngram_start_bounds(width)
    starts = lines.rows.filter(line_filter).withColumn(
        "start", explode_outer(sequence(first_start, last_start))
    )
    words = [
        coalesce(get("words", col("start") + offset), lit(0)) for offset in range(width)
    ]
    # Words are already hashed, so shift-and-XOR is enough to assign an n-gram to a pass. Only that pass hashes it.
    pass_key = reduce(
        lambda a, b: a.bitwiseXOR(b),
        (shiftrightunsigned(word, shift) for shift, word in enumerate(words, 1)),
    )
    position = shiftleft("number", OFFSET_BITS) + (col("start") - first_start)
    word_count = lines.measures["n_words"]
    position_bits = lines.measures["numbers"].bit_length() + OFFSET_BITS
    n_passes = min(MAX_RUN_PASSES, math.ceil(word_count / MIN_PASS_RUNS) or 1)
    n_tasks = compute_task_count(
        workspace.spark, word_count / n_passes, buckets.ENTRIES_PER_TASK
    )

    def run_pass(pass_index: int) -> DataFrame:
        batch = starts.filter(pass_key % n_passes == pass_index).select(
            xxhash64(*words).alias("hash"), position.alias("place")
        )
        with repeat_detection_conf(workspace.spark, n_tasks):
            return stage(
                workspace, repeats(batch, word_count / n_passes, position_bits), "runs"
            ).rows

    repeated_ngrams = with_hot_hash_counts(
        workspace, reduce(DataFrame.union, map(run_pass, range(n_passes)))
    ).withColumns(
        {
            name: shiftright(source, OFFSET_BITS)
            for name, source in (
                ("piece", "place"),
                ("first", "first"),
                ("last", "last"),
            )
        }
    )
    extra_pieces = explode(
        sequence(col("number") + 1, col("number") + _last_piece_index())
    ).alias("piece")
    piece_to_line = stage(
        workspace,
        lines.rows.filter(_last_piece_index() > 0).select(extra_pieces, "number"),
        "pieces",
    )
    shared_ngrams = repeated_ngrams.filter("first < last").join(
        piece_to_line.lookup(), "piece", "left"
    )
    with_levels = shared_ngrams.withColumns(
        {"number": coalesce("number", "piece"), "level": _ceil_log2(col("count"))}
    )
    packed_ngrams = with_levels.selectExpr(
        "number",
        f"(level << 32) + place - (number << {OFFSET_BITS}) AS run",
        "(xxhash64(count, first, last) << 6) + level AS bucket",
    )
    by_line = packed_ngrams.repartition(n_tasks, "number").groupBy("number")
    return by_line.agg(
        collect_list("run").alias("runs"), collect_list("bucket").alias("buckets")
    )


def _min_cost_to_break_ngrams(
    levels: Column, cutoff: Column, similarity: float
) -> Column:
    """Return the minimum edit cost to break every n-gram up to level ``cutoff``, given all ``levels`` in line order.

    A substitution or deletion costs 1 and breaks ``width`` n-grams. An insertion breaks one
    fewer, and costs only ``similarity`` because the longer line allows more edits.
    """
    width = _choose_ngram_width(similarity)

    def update_costs(costs: Column, level: Column) -> Column:
        """Advance by one n-gram. ``costs[k]`` is the cost for the n-grams so far, excluding the last k."""
        break_cost = (
            least(costs[width - 1] + 1, costs[width - 2] + similarity)
            if width > 1
            else costs[0] + 1
        )
        return array(
            when(level <= cutoff, break_cost).otherwise(costs[0]),
            *(costs[k] for k in range(width - 1)),
        )

    return aggregate(levels, array_repeat(lit(0.0), width), update_costs)[0]


def _build_ngram_entries(
    workspace: Workspace, lines: StagedTable, line_filter: Column, similarity: float
) -> DataFrame:
    width = _choose_ngram_width(similarity)
    edit_budget = col("n_words") * (1 - similarity) + 1e-3
    first_start, last_start = _ngram_start_bounds(width)
    shared_ngrams = _find_shared_ngrams(workspace, lines, line_filter, width)
    with_lengths = shared_ngrams.join(
        lines.rows.filter(line_filter)
        .select("number", "node", "n_words")
        .hint("shuffle_hash"),
        "number",
    )
    n_unique = last_start - first_start + 1 - size("runs")
    candidates = with_lengths.filter(n_unique <= width * edit_budget).withColumn(
        "runs", sort_array("runs")
    )

    def level_at_rank(rank: Column) -> Column:
        """Return the lowest level at or below which a line has more than ``rank`` n-grams."""
        index = floor(rank).cast("int") - n_unique
        return when(index < 0, 0).otherwise(
            coalesce(shiftright(get("runs", index), 32), lit(63))
        )

    # ``enough`` is a safe cutoff: too many n-grams to break, wherever they lie. Lower ones are tried from ``scant`` up.
    with_bounds = candidates.withColumns(
        {
            "scant": level_at_rank(width * edit_budget / 2),
            "enough": level_at_rank(width * edit_budget),
        }
    )
    shared_offsets = transform("runs", lambda ngram: ngram.bitwiseAND(0xFFFFFFFF) * 64)
    packed_unique = array_except(
        sequence(lit(0), (last_start - first_start).cast("long") * 64, lit(64)),
        shared_offsets,
    )
    packed_shared = transform(
        "runs", lambda ngram: ngram.bitwiseAND(0xFFFFFFFF) * 64 + shiftright(ngram, 32)
    )
    levels_by_offset = transform(
        sort_array(concat(packed_unique, packed_shared)),
        lambda ngram: ngram.bitwiseAND(63),
    )

    def find_min_cutoff(levels: Column) -> Column:
        def update_cutoff(best: Column, level: Column) -> Column:
            is_candidate = (level < best) & array_contains(levels, level)
            return when(
                is_candidate
                & (_min_cost_to_break_ngrams(levels, level, similarity) > edit_budget),
                level,
            ).otherwise(best)

        return aggregate(sequence("scant", "enough"), "enough", update_cutoff)

    # Bind the levels to a lambda argument so that they are sorted once, not once per candidate cutoff.
    cutoff = when(
        expr("scant < enough"), transform(array(levels_by_offset), find_min_cutoff)[0]
    ).otherwise(col("enough"))
    # If the cutoff were nullable, Spark would evaluate it twice, the first time to filter out nulls.
    with_cutoff = with_bounds.select(
        "node", "n_words", "buckets", coalesce(cutoff, lit(63)).alias("cutoff")
    )
    keys = with_cutoff.withColumn(
        "bucket", explode(when(col("cutoff") > 0, array_distinct("buckets")))
    )
    return keys.filter("(bucket & 63) <= cutoff").select("bucket", "node", "n_words")


def _build_wording_entries(lines: DataFrame, max_edits: Column) -> DataFrame:
    exact_key = array(xxhash64("words"))
    deletion_keys = expr(
        "transform(words, (word, at) -> xxhash64(slice(words, 1, at), slice(words, at + 2, n_words)))"
    )
    keys = when(max_edits > 0, array_union(exact_key, deletion_keys)).otherwise(
        exact_key
    )
    return lines.select(explode(keys).alias("bucket"), "node", "n_words")


def _build_bucket_entries(
    workspace: Workspace, lines: StagedTable, similarity: float
) -> DataFrame:
    """Stage one row of ``bucket``, ``node`` and ``n_words`` for each blocking key of each line."""
    lines_with_words = lines.rows.filter("n_words > 0")
    length = col("n_words")
    # The longer line of a pair determines the allowed edits, so some lengths need both kinds of keys.
    max_edits, max_edits_vs_longer = (
        allowed_edits(length, other_length, similarity)
        for other_length in (length, length + 2)
    )
    ngram_entries = _build_ngram_entries(
        workspace, lines, (length > 0) & (max_edits_vs_longer > 1), similarity
    )
    return stage(
        workspace,
        ngram_entries.union(
            _build_wording_entries(lines_with_words.filter(max_edits <= 1), max_edits)
        ),
        "keys",
    ).rows


def _drop_singleton_buckets(workspace: Workspace, entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets with more than one entry, adding the bucket size as ``count``."""
    bucket_sizes = stage(
        workspace, entries.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    return stage(
        workspace,
        entries.join(bucket_sizes.sparing_driver().lookup(), "bucket"),
        "entries",
    ).rows


def _compute_line_signatures(lines: StagedTable) -> DataFrame:
    """Return each ``node`` with its word count and a bitmask (``_WORD_MASK_COLUMNS``) with one bit set per word.

    A word that makes up at least a sixteenth of the line also sets its bit in ``_HEAVY_MASK_COLUMNS``, where each
    bit represents at least ``heavy_words`` occurrences.
    """
    sorted_words = lines.rows.select(
        "node", "n_words", sort_array("words").alias("words")
    )
    words = sorted_words.select("*", posexplode_outer("words").alias("at", "word"))
    is_last_heavy_occurrence = "get(words, at - ((n_words - 1) >> 4)) <=> word AND NOT get(words, at + 1) <=> word"
    word_bits = words.selectExpr(
        "node",
        "n_words",
        f"pmod(word, {64 * len(_WORD_MASK_COLUMNS)}) AS bit",
        f"if({is_last_heavy_occurrence}, at + 2 - array_position(words, word), NULL) AS count",
    )
    mask_aggs = (
        expr(
            f"bit_or(if({condition} AND bit >> 6 = {index}, 1L << int(bit & 63), 0L)) AS {name}"
        )
        for names, condition in (
            (_WORD_MASK_COLUMNS, "true"),
            (_HEAVY_MASK_COLUMNS, "count IS NOT NULL"),
        )
        for index, name in enumerate(names)
    )
    return word_bits.groupBy("node", "n_words").agg(
        expr("coalesce(min(count), 1) AS heavy_words"), *mask_aggs
    )


def _passes_signature_filter(similarity: float) -> Column:
    """Return whether lines ``a`` and ``b`` could match, using their signatures to lower-bound the edit distance.

    A line needs one edit per word missing from the other line, plus one per word by which it is shorter.
    """

    def min_edits_sql(side: str, other: str) -> str:
        missing_words, missing_heavy = (
            " + ".join(
                f"bit_count({side}_{mask} & ~{other}_{word_mask})"
                for mask, word_mask in zip(names, _WORD_MASK_COLUMNS)
            )
            for names in (_WORD_MASK_COLUMNS, _HEAVY_MASK_COLUMNS)
        )
        return f"{missing_words} + ({side}_heavy_words - 1) * ({missing_heavy}) + greatest({other}_n_words - {side}_n_words, 0)"

    max_edits = allowed_edits(col("a_n_words"), col("b_n_words"), similarity)
    return (expr(min_edits_sql("a", "b")) <= max_edits) & (
        expr(min_edits_sql("b", "a")) <= max_edits
    )


def _count_unresolved_pairs(members: StagedTable) -> float:
    """Count the pairs of bucket members that are in different components, summed over all buckets."""
    component_sizes = members.rows.groupBy("bucket", "component").count()
    pair_counts = component_sizes.groupBy("bucket").agg(
        expr("(pow(sum(count), 2) - sum(pow(count, 2))) / 2 AS pairs")
    )
    return pair_counts.agg(F.sum("pairs")).first()[0] or 0


def _sample_peer_pairs(
    workspace: Workspace, members: StagedTable, draw: int
) -> DataFrame:
    """Pair each member ``b`` with a leader ``a`` sampled from its bucket and length bin, if their components differ."""
    # Lengths within about 10% of each other share a bin. The bin boundaries shift with every draw.
    binned = members.rows.withColumn("length", floor(log("n_words") * 10 + draw * 0.4))
    leader = min_by("node", xxhash64("node", lit(draw))).alias("a")
    leader_component = min_by("component", xxhash64("node", lit(draw))).alias(
        "a_component"
    )
    leaders = stage(
        workspace,
        binned.groupBy("bucket", "length").agg(leader, leader_component),
        "peers",
    )
    pairs = binned.join(leaders.lookup(), ["bucket", "length"]).filter(
        "component != a_component"
    )
    return pairs.selectExpr("a", "node AS b").distinct()


def _drop_redundant_buckets(workspace: Workspace, members: DataFrame) -> DataFrame:
    """Add each member's ``previous`` bucket, and drop the buckets whose members all have the same one.

    Lines with a common passage share many buckets, but only need to be compared in the first. Also adds a
    ``crowded`` flag that marks hot buckets.
    """
    previous_bucket = lag("bucket").over(Window.partitionBy("node").orderBy("bucket"))
    with_previous = stage(
        workspace,
        members.withColumn("previous", coalesce(previous_bucket, "node")),
        "traced",
    ).rows
    bucket_flags = with_previous.groupBy("bucket").agg(
        (F.min("previous") < F.max("previous")).alias("new"),
        (F.count("*") > HOT_BUCKET_LINES).alias("crowded"),
    )
    return with_previous.join(
        stage(workspace, bucket_flags.filter("new").drop("new"), "new")
        .sparing_driver()
        .lookup(),
        "bucket",
    )


def _load_spellings(
    workspace: Workspace, lines: DataFrame, nodes: DataFrame
) -> StagedTable:
    """Stage the ``spelling`` of each of the given nodes, which must be distinct."""
    selected_lines = lines.join(
        stage(workspace, nodes, "ends").lookup(), "node", "left_semi"
    )
    spellings = selected_lines.select("node", spelling(col("words")).alias("spelling"))
    return stage(workspace, spellings, "spellings").sparing_driver()


def _verify_pairs(
    workspace: Workspace,
    pairs: DataFrame,
    lines: DataFrame,
    similarity: float,
    bytes_per_pass: float,
) -> StagedTable:
    """Return the pairs that match. The shuffle replicates a line once per pair, so large inputs run in passes."""
    candidates = stage(workspace, pairs.select("a", "b"), "pairs")
    spellings = _load_spellings(
        workspace,
        lines,
        candidates.rows.select(explode(array("a", "b")).alias("node")).distinct(),
    )
    n_passes = (
        math.ceil(
            candidates.count * spellings.size / (spellings.count or 1) / bytes_per_pass
        )
        or 1
    )

    def run_pass(pass_index: int) -> StagedTable:
        batch = candidates.rows.filter(
            pmod(xxhash64("a", "b"), lit(n_passes)) == pass_index
        )
        with_spellings = buckets.join_pair_attributes(
            spread(batch), spellings, "spelling"
        )
        is_similar = is_edit_similar(col("a_spelling"), col("b_spelling"), similarity)
        return stage(
            workspace, with_spellings.filter(is_similar).select("a", "b"), "links"
        )

    if n_passes == 1:
        return run_pass(0)
    return stage(
        workspace,
        reduce(
            DataFrame.union,
            (run_pass(pass_index).rows for pass_index in range(n_passes)),
        ),
        "links",
    )


def _prepare_tile_members(
    workspace: Workspace,
    unresolved: StagedTable,
    lines: DataFrame,
    signatures: StagedTable,
) -> DataFrame:
    """Return the members to tile, with their signatures and, for most members of hot buckets, their ``spelling``."""
    members = _drop_redundant_buckets(workspace, unresolved.rows)
    hot_bucket_counts = (
        members.filter(col("crowded") & (col("n_words") <= PART_WORDS))
        .groupBy("node")
        .count()
    )
    spellings = _load_spellings(
        workspace,
        lines,
        hot_bucket_counts.filter(col("count") <= MAX_HOT_BUCKETS).select("node"),
    )
    enriched = (
        members.drop("n_words")
        .join(signatures.lookup(), "node")
        .join(spellings.lookup(), "node", "left")
    )
    tile_members = enriched.withColumn(
        "spelling", when(col("crowded"), col("spelling"))
    ).drop("crowded")
    return stage(workspace, tile_members, "outlined").rows


def _compare_tile_pairs(
    workspace: Workspace, members: DataFrame, similarity: float
) -> StagedTable:
    """Return the component pairs that match in a tile (``linked``), and candidate line pairs missing a spelling."""
    tiles = buckets.tiles(workspace, members, lit(1), TILE_LINES)
    tile_key = ["bucket", "low", "high"]
    payload_columns = ["component", "previous", "spelling", *_SIGNATURE_COLUMNS]
    low_block, high_block = (
        tiles.filter(f"block = {block_column}").selectExpr(
            *tile_key,
            f"node AS {side}",
            *(f"{name} AS {side}_{name}" for name in payload_columns),
        )
        for block_column, side in (("low", "a"), ("high", "b"))
    )
    is_new_pair = expr(
        "a_component != b_component AND (low < high OR a < b) AND a_previous != b_previous"
    )
    has_spellings = expr("a_spelling IS NOT NULL AND b_spelling IS NOT NULL")
    max_edits = allowed_edits(col("a_n_words"), col("b_n_words"), similarity)
    is_similar = (
        call_function("levenshtein", col("a_spelling"), col("b_spelling"), max_edits)
        >= 0
    )
    pairs = low_block.join(high_block.hint("merge"), tile_key).filter(
        is_new_pair
        & _passes_signature_filter(similarity)
        & (~has_spellings | is_similar)
    )
    endpoints = [
        when(has_spellings, col(f"{side}_component")).otherwise(col(side))
        for side in "ab"
    ]
    ordered_pairs = pairs.select(
        least(*endpoints).alias("a"),
        greatest(*endpoints).alias("b"),
        has_spellings.alias("linked"),
    )
    return stage(workspace, ordered_pairs.distinct(), "met", linked=count_if("linked"))


def _find_line_components(
    workspace: Workspace, lines: StagedTable, entries: DataFrame, similarity: float
) -> ConnectedComponents:
    members, candidate_nodes = buckets.assign_bucket_leaders(
        workspace, _drop_singleton_buckets(workspace, entries), "n_words"
    )
    selected_lines = lines.rows.join(
        candidate_nodes.lookup("node"), "node", "left_semi"
    )
    candidate_lines = stage(
        workspace, selected_lines, "compared", n_words=F.sum("n_words")
    )
    signatures = stage(
        workspace, _compute_line_signatures(candidate_lines), "outlines"
    ).sparing_driver()
    signature_filter = _passes_signature_filter(similarity)

    def verify(pairs: DataFrame) -> StagedTable:
        return _verify_pairs(
            workspace,
            pairs,
            candidate_lines.rows,
            similarity,
            max(lines.size / MAX_PASSES, MIN_PASS_BYTES),
        )

    def link_and_get_unresolved(pairs: DataFrame) -> StagedTable:
        components.add(
            verify(
                buckets.join_pair_attributes(
                    pairs, signatures, *_SIGNATURE_COLUMNS
                ).filter(signature_filter)
            )
        )
        return buckets.unsettled(workspace, members, components)

    components = ConnectedComponents(workspace)
    unresolved = link_and_get_unresolved(buckets.build_leader_pairs(members))
    prev_pair_count = math.inf
    # Resample leaders: a line that only quotes a cluster of near-duplicates may lead their bucket yet match none.
    for draw in count():
        if (
            unresolved.count**2 <= FEW_PAIRS
            or not FEW_PAIRS
            < (pair_count := _count_unresolved_pairs(unresolved))
            <= prev_pair_count / 2
        ):
            break
        unresolved = link_and_get_unresolved(
            _sample_peer_pairs(workspace, unresolved, draw)
        )
        prev_pair_count = pair_count
    if unresolved.count:
        edges = tile_pairs = _compare_tile_pairs(
            workspace,
            _prepare_tile_members(
                workspace, unresolved, candidate_lines.rows, signatures
            ),
            similarity,
        )
        if tile_pairs.measures["linked"] < tile_pairs.count:
            verified_edges = verify(tile_pairs.rows.filter("NOT linked")).rows
            edges = stage(
                workspace,
                tile_pairs.rows.filter("linked").select("a", "b").union(verified_edges),
                "links",
            )
        components.add(edges)
    return components
