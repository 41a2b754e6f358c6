"""Detect benchmark contamination: documents that contain test items verbatim, edited or reordered.

Documents and items are joined on **seeds**, n-grams of ``min_match`` words. Pairs that share enough seeds
are aligned by greedy string tiling, and an item has leaked if the tiles cover enough of it. The prefilters
drop only pairs that provably cannot reach the threshold. The benchmark may be of any size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from platterwatch.llm.documents import (
    DOC_KEY,
    doc_join_condition,
    select_keyed_texts,
    sanitize_text,
)
from platterwatch.llm.tables import StagedTable, stage
from platterwatch.llm.tiling import Tile, RollingHashSequence, find_greedy_tiles
from platterwatch.llm.words import (
    split_normalised_words,
    slice_batches,
    to_list_array,
    lengths_to_offsets,
)
from platterwatch.workspace import Workspace, spread

# Seeds in more items than this (e.g. template phrases) are joined only for items that could match on them alone.
COMMON_SEED_ITEMS = 32
MAX_FILTER_WORDS = 1 << 21
# Approximate size of a shard of items. A document is sent to the tiling step once per shard with candidates.
SHELF_BYTES = 8 << 20

_LEAKS_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*DOC_KEY, "item_id"], pa.int64()),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32()))),
    }
)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, min_match: int = 4
) -> StagedTable:
    """Find every (``DOC_KEY``, ``item_id``) pair whose ``tiles`` cover at least ``coverage`` of the item.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Words are split on whitespace and compared
    ignoring case and punctuation; each tile holds its length and zero-based start offsets, in words. The
    threshold is inclusive. Texts are never truncated. Null and empty texts, and items shorter than
    ``min_match`` words, match nothing. Duplicate rows on either side count once, ids may be null,
    other columns are ignored, and the result is empty if either input is.
    """
    if not 0 < coverage <= 1 or min_match < 1:
        raise ValueError(
            "The coverage must lie above 0 and at most at 1, and a match needs a word."
        )
    spark = docs.sparkSession
    texts_df = spread(select_keyed_texts(docs))
    with Workspace(spark, "seeds") as workspace:
        distinct_items_df = benchmark.select(
            col("item_id").cast("long"), sanitize_text().alias("text")
        ).distinct()
        tokenized_df = distinct_items_df.mapInArrow(
            partial(_tokenize_items, min_match),
            "item_id long, words array<long>, seeds array<long>",
        )
        items = stage(
            workspace,
            tokenized_df.withColumn("item", monotonically_increasing_id()),
            "items",
        )
        seeds = _build_item_seeds(workspace, items, coverage, min_match)

        seed_filter = spark.sparkContext.broadcast(_build_seed_bloom_filter(seeds))
        doc_seeds_df = texts_df.mapInArrow(
            partial(_extract_candidate_seeds, seed_filter, min_match),
            "doc_id long, text_key long, seed long",
        )
        max_coverage = (F.max("credit") + F.sum("places") * min_match) / F.max(
            "n_words"
        )
        pairs_df = (
            doc_seeds_df.join(seeds.lookup(), "seed")
            .groupBy(*DOC_KEY, "item")
            .agg(max_coverage.alias("at_most"))
        )
        candidate_pairs_df = pairs_df.where(col("at_most") >= coverage).join(
            items.lookup("item", "item_id", "words"), "item"
        )
        shard = pmod(xxhash64("item"), lit(math.ceil((items.size + 1) / SHELF_BYTES)))
        sharded_df = candidate_pairs_df.groupBy(*DOC_KEY, shard).agg(
            collect_list(struct("item_id", "words")).alias("items")
        )
        lengths = transform("items.words", lambda words: size(words)).alias("lengths")
        flattened_df = sharded_df.select(
            *DOC_KEY,
            col("items.item_id").alias("item_ids"),
            lengths,
            flatten("items.words").alias("words")
        )
        lookup_df = stage(workspace, flattened_df, "candidates").lookup()
        seed_filter.unpersist()

        candidates_df = texts_df.join(
            lookup_df, [texts_df[name].eqNullSafe(lookup_df[name]) for name in DOC_KEY]
        )
        tiling_input_df = candidates_df.select(
            texts_df["*"], "item_ids", "lengths", "words"
        )
        leaks_df = tiling_input_df.mapInArrow(
            partial(_tile_candidates, coverage, min_match),
            from_arrow_schema(_LEAKS_SCHEMA),
        )
        return stage(Workspace(spark, "leaks"), leaks_df.distinct(), "leaks")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` (the number of ``find_leaks`` matches) for every row.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage; ties go to the smallest id.
    Uncontaminated rows have a coverage of 0 and a null ``item_id``.
    """
    leaks_df = find_leaks(docs, benchmark, coverage, min_match).rows
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    aggregated_df = leaks_df.groupBy(*DOC_KEY).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    doc_summary_df = aggregated_df.select(*DOC_KEY, "n_items", "best.*")
    lookup_df = stage(
        Workspace(docs.sparkSession, "leaks"), doc_summary_df, "contaminated"
    ).lookup()
    return docs.join(lookup_df, doc_join_condition(lookup_df, docs), "left").select(
        docs["doc_id"],
        lookup_df["n_items"].isNotNull().alias("contaminated"),
        coalesce(lookup_df["n_items"], lit(0)).alias("n_items"),
        lookup_df["item_id"],
        coalesce(lookup_df["coverage"], lit(0)).alias("coverage"),
        lookup_df["tiles"],
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Drop the rows that ``find_leaks`` matches to any benchmark item, preserving all columns."""
    leaked_keys_df = find_leaks(docs, benchmark, coverage, min_match).lookup(*DOC_KEY)
    return docs.join(
        leaked_keys_df, doc_join_condition(leaked_keys_df, docs), "left_anti"
    )


def _build_item_seeds(
    workspace: Workspace, items: StagedTable, coverage: float, min_match: int
) -> StagedTable:
    """Build the seeds to join on, with occurrences per ``item`` (``places``) and the item's ``n_words`` and ``credit``.

    If an item's common seeds together cover too few words to reach the threshold, they are dropped from the join.
    Their word count (``credit``) is instead added to the coverage bound of every document that shares another seed.
    """
    occurrences_df = items.rows.select(
        "item",
        size("words").alias("n_words"),
        posexplode("seeds").alias("place", "seed"),
    )
    seed_flags_df = occurrences_df.groupBy("seed").agg(
        (count_distinct("item") > COMMON_SEED_ITEMS).alias("common")
    )
    common_seeds = stage(workspace, seed_flags_df.where("common"), "common")
    flagged_df = occurrences_df.join(common_seeds.lookup(), "seed", "left")
    word_positions = explode(sequence("place", col("place") + min_match - 1)).alias(
        "word"
    )
    covered_by_item = (
        flagged_df.where("common")
        .select("item", "n_words", word_positions)
        .groupBy("item", "n_words")
    )
    credits_df = covered_by_item.agg(count_distinct("word").alias("credit")).where(
        col("credit") / col("n_words") < coverage
    )
    with_credits_df = flagged_df.join(
        stage(workspace, credits_df.drop("n_words"), "credits").lookup(), "item", "left"
    )
    join_seeds_df = with_credits_df.where("common IS NULL OR credit IS NULL").fillna(
        {"credit": 0}
    )
    return stage(
        workspace,
        join_seeds_df.groupBy("seed", "item", "n_words", "credit").agg(
            count("*").alias("places")
        ),
        "seeds",
    )


def _build_seed_bloom_filter(seeds: StagedTable) -> np.ndarray:
    """Build a Bloom filter of at most ``MAX_FILTER_WORDS`` 64-bit words. Each seed sets two bits in one word."""
    num_words = min(2 << seeds.count.bit_length(), MAX_FILTER_WORDS)
    bitmask = expr("bit_or(1L << int(seed >> 58 & 63) | 1L << int(seed >> 52 & 63))")
    nonzero_words = (
        seeds.rows.groupBy(col("seed").bitwiseAND(num_words - 1).alias("word"))
        .agg(bitmask.alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _tokenize_items(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_normalised_words(batch["text"])
        hashes = words.hashes()
        row_indices, seeds = words.ngrams(hashes, min_match)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": to_list_array(hashes.view(np.int64), words.lengths),
                "seeds": to_list_array(
                    seeds.view(np.int64), np.bincount(row_indices, minlength=len(batch))
                ),
            }
        )


def _extract_candidate_seeds(
    seed_filter: Broadcast, min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct seeds that pass the Bloom filter."""
    for batch in slice_batches(batches):
        words = split_normalised_words(batch["text"])
        row_indices, hashes = words.ngrams(words.hashes(), min_match)
        seeds = hashes.view(np.int64)
        bits = seed_filter.value[seeds & (len(seed_filter.value) - 1)]
        hit_indices = np.flatnonzero(
            (bits >> (seeds >> 58 & 63)) & (bits >> (seeds >> 52 & 63)) & 1
        )
        doc_seeds = pa.table(
            batch.select(DOC_KEY)
            .take(row_indices[hit_indices])
            .append_column("seed", pa.array(seeds[hit_indices]))
        )
        yield from doc_seeds.group_by(
            doc_seeds.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _tile_candidates(
    coverage: float, min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_normalised_words(batch["text"])
        leaks = []
        hashes_by_doc = np.split(
            words.hashes(), lengths_to_offsets(words.lengths)[1:-1]
        )
        for row, item_words, doc_hashes in zip(
            batch.drop_columns(["text", "words"]).to_pylist(),
            batch["words"],
            hashes_by_doc,
        ):
            doc_sequence = RollingHashSequence(doc_hashes)
            hashes_by_item = np.split(
                item_words.values.to_numpy().view(np.uint64),
                lengths_to_offsets(row["lengths"])[1:-1],
            )
            for item_id, item_hashes in zip(row["item_ids"], hashes_by_item):
                tiles = find_greedy_tiles(
                    RollingHashSequence(item_hashes), doc_sequence, min_match
                )
                item_coverage = sum(tile.length for tile in tiles) / len(item_hashes)
                if item_coverage >= coverage:
                    leaks.append(
                        {
                            **row,
                            "item_id": item_id,
                            "coverage": item_coverage,
                            "tiles": tiles,
                        }
                    )
        yield pa.RecordBatch.from_pylist(leaks, _LEAKS_SCHEMA)
