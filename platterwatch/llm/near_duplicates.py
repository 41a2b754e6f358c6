"""Near-duplicate detection on word shingle sets, using SetSketch and locality-sensitive hashing (LSH).

Documents with identical sets are first collapsed into one node. Nodes that match on a band of
``REGISTERS_PER_BAND`` registers form candidate pairs. A pair is pruned if its sketches show it is very unlikely
to reach the threshold, and is otherwise verified with exact Jaccard similarity. At a similarity of 0.75, all 48
bands miss a pair about twice in a million, and the sketch filter wrongly prunes one less often; both false
negative rates fall quickly at higher similarities. Recall drops noticeably for thresholds below 0.6.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    substring,
    xxhash64,
)

from platterwatch.llm import buckets, setsketch
from platterwatch.llm.documents import (
    DOC_KEY,
    doc_join_condition,
    select_keyed_texts,
    dedup_order,
)
from platterwatch.llm.graph import ConnectedComponents
from platterwatch.llm.tables import StagedTable, stage
from platterwatch.llm.words import (
    slice_batches,
    to_list_array,
    mix64,
    lengths_to_offsets,
    split_words,
    rolling_hashes,
)
from platterwatch.workspace import Workspace, spread

REGISTERS_PER_BAND = 5
NUM_BANDS = setsketch.NUM_REGISTERS // REGISTERS_PER_BAND
# Log-likelihood ratio (equivalent to five standard errors) at or above which a pair is pruned on its sketches alone.
EVIDENCE_THRESHOLD = 12.5
# Approximate number of shingles per tile block; each set counts as at least ``_MIN_WEIGHT``.
TILE_SHINGLES = 200_000
_MIN_WEIGHT = 1000
_PAIR_BATCH_SIZE = 4096
_PAIRS_SCHEMA = "a long, b long"


def near_duplicates(
    docs: DataFrame, similarity: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than ``shingle_words`` words forms
    a single shingle; a null or blank text has no shingles and matches nothing. Texts are never truncated, and
    shingles are compared by 64-bit hash. The threshold is inclusive. ``kept`` is true when ``doc_id`` equals
    ``component_id``, so duplicate rows get the same result; a component whose ids are all null has a null id.
    Empty input produces an empty result.
    """
    sketches, groups = _group_near_duplicates(docs, similarity, shingle_words)
    joined_df = sketches.rows.join(groups.lookup(), "set_key", "left")
    components_df = joined_df.select(
        "doc_id", "n_shingles", coalesce("first.doc_id", "doc_id").alias("component_id")
    )
    return components_df.withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicates``.

    The row with the smallest id is kept; null ids sort last, and ties are broken by a hash of the text.
    Rows without words are always kept.
    """
    sketches, groups = _group_near_duplicates(docs, similarity, shingle_words)
    flagged_df = sketches.rows.join(groups.lookup(), "set_key").select(
        *DOC_KEY, (dedup_order() == col("first")).alias("stays")
    )
    counts_df = flagged_df.groupBy(*DOC_KEY).agg(
        F.max("stays").alias("stays"), count("*").alias("copies")
    )
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    duplicates = stage(
        workspace,
        counts_df.filter("NOT stays OR copies > 1"),
        "surplus",
        repeated=count_if("stays"),
    )
    lookup_df = duplicates.lookup()
    unique_df = docs.join(lookup_df, doc_join_condition(lookup_df, docs), "left_anti")
    if not duplicates.measures["repeated"]:
        return unique_df
    repeated_df = docs.join(
        lookup_df, doc_join_condition(lookup_df, docs) & lookup_df["stays"], "left_semi"
    )
    return unique_df.union(repeated_df.dropDuplicates(["doc_id", "text"]))


def compute_shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    offsets = lengths_to_offsets(words.lengths).tolist()
    shingle_hashes = mix64(rolling_hashes(word_hashes, width)).view(np.int64)
    shingle_sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            shingle_sets.append(
                mix64(rolling_hashes(word_hashes[start:end], max(end - start, 1))).view(
                    np.int64
                )
            )
    return shingle_sets


def _group_near_duplicates(
    docs: DataFrame, similarity: float, width: int
) -> tuple[StagedTable, StagedTable]:
    """Return per-row sketches and a mapping from each grouped ``set_key`` to its group's ``first`` document."""
    if not 0 < similarity <= 1 or width < 1:
        raise ValueError(
            "The similarity must lie above 0 and at most at 1, and a shingle needs a word."
        )
    spark = docs.sparkSession
    texts = spread(select_keyed_texts(docs))
    output_workspace = Workspace(spark, "near-duplicates")
    schema = (
        "doc_id long, text_key long, n_shingles long, set_key binary, registers binary"
    )
    sketches = stage(
        output_workspace,
        texts.mapInArrow(partial(_sketch_batches, width), schema),
        "sketches",
    )
    with Workspace(spark, "sketch-bands") as workspace:
        grouped_by_set = sketches.rows.filter("n_shingles > 0").groupBy(
            "set_key", "n_shingles"
        )
        distinct_sets_df = grouped_by_set.agg(
            F.min(dedup_order()).alias("first"),
            count("*").alias("copies"),
            first("registers").alias("registers"),
        )
        nodes = stage(
            workspace,
            distinct_sets_df.withColumn("node", monotonically_increasing_id()),
            "nodes",
        )
        components = _find_set_components(workspace, texts, nodes, similarity, width)
        labelled_df = components.label(
            nodes.rows.select("node", "set_key", "first", "copies")
        )
        component_stats_df = labelled_df.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("copies").alias("copies")
        )
        representatives = stage(
            workspace, component_stats_df.filter("copies > 1").drop("copies"), "firsts"
        )
        groups_df = (
            labelled_df.select("set_key", "component")
            .join(representatives.lookup(), "component")
            .drop("component")
        )
        return sketches, stage(output_workspace, groups_df, "groups")


def _find_set_components(
    workspace: Workspace,
    texts: DataFrame,
    nodes: StagedTable,
    similarity: float,
    width: int,
) -> ConnectedComponents:
    band_bytes = REGISTERS_PER_BAND * setsketch.REGISTER_TYPE.itemsize
    band_hashes = [
        xxhash64(substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(NUM_BANDS)
    ]
    # Store the band index in the low byte of the bucket key.
    bucket_keys = [
        band_hash.bitwiseAND(-256) + band for band, band_hash in enumerate(band_hashes)
    ]
    members, candidates = buckets.build_candidate_buckets(workspace, nodes, bucket_keys)
    candidate_sketches_df = nodes.rows.join(candidates.lookup(), "node").select(
        "node", "first.*", "n_shingles", "registers"
    )
    candidate_sketches = stage(workspace, candidate_sketches_df, "wanted")
    lookup_df = candidate_sketches.lookup()
    candidate_texts_df = texts.join(
        lookup_df, [texts[name].eqNullSafe(lookup_df[name]) for name in DOC_KEY]
    )
    candidate_texts_df = candidate_texts_df.select(
        "node", "n_shingles", "registers", "text"
    ).dropDuplicates(["node"])
    sets = stage(
        workspace,
        candidate_texts_df.mapInArrow(
            _compress_texts,
            "node long, n_shingles long, registers binary, packed binary",
        ),
        "sets",
    )

    components = ConnectedComponents(workspace)
    leader_pairs_df = buckets.join_pair_attributes(
        buckets.build_leader_pairs(members),
        candidate_sketches,
        "n_shingles",
        "registers",
    )
    likely_pairs_df = stage(
        workspace,
        leader_pairs_df.mapInArrow(
            partial(_filter_pairs_by_sketch, similarity), _PAIRS_SCHEMA
        ),
        "likely",
    ).rows
    edges_df = buckets.join_pair_attributes(likely_pairs_df, sets, "packed").mapInArrow(
        partial(_filter_pairs_by_jaccard, similarity, width), _PAIRS_SCHEMA
    )
    components.add(stage(workspace, edges_df, "links"))

    unresolved = buckets.unsettled(workspace, members, components)
    if unresolved.count:
        candidate_sets = _filter_candidate_sets(
            workspace, unresolved, sets, similarity, width
        )
        member_sizes_df = unresolved.rows.join(
            candidate_sets.lookup("node", "n_shingles", "shared"), "node"
        )
        min_sizes = stage(
            workspace,
            member_sizes_df.groupBy("bucket").agg(
                F.min("n_shingles").alias("smallest")
            ),
            "smallest",
        )
        jaccard_upper_bound = expr(
            "shared / (n_shingles + greatest(smallest - shared, 0))"
        )
        eligible_df = (
            member_sizes_df.join(min_sizes.lookup(), "bucket")
            .filter(jaccard_upper_bound >= similarity)
            .drop("smallest")
        )
        tiles_df = buckets.tiles(
            workspace,
            eligible_df,
            greatest("n_shingles", lit(_MIN_WEIGHT)),
            TILE_SHINGLES,
        )
        grouped_by_tile = tiles_df.join(
            candidate_sets.lookup("node", "registers", "packed"), "node"
        ).groupBy("bucket", "low", "high")
        edges_df = grouped_by_tile.applyInArrow(
            lambda tile: _tile_links(similarity, width, tile), _PAIRS_SCHEMA
        )
        components.add(stage(workspace, edges_df, "links"))
    return components


def _filter_candidate_sets(
    workspace: Workspace,
    members: StagedTable,
    sets: StagedTable,
    similarity: float,
    width: int,
) -> StagedTable:
    """Return the member sets that share enough shingles with other members to possibly reach the threshold.

    The ``shared`` column counts a set's shingles that occur in any other member. This prunes buckets whose
    members only have a passage in common, in time linear in the bucket size.
    """
    nodes = stage(workspace, members.rows.select("node").distinct(), "nodes")
    member_sets_df = sets.rows.join(nodes.lookup(), "node")
    shingles_df = spread(member_sets_df.select("node", "packed")).mapInArrow(
        partial(_shingle_batches, width), "node long, shingles array<long>"
    )
    grouped_by_shingle = shingles_df.select(
        "node", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared_df = grouped_by_shingle.agg(
        count("*").alias("holders"), F.min("node").alias("node")
    ).filter("holders = 1")
    unshared_counts = stage(
        workspace, unshared_df.groupBy("node").agg(count("*").alias("own")), "own"
    )
    shared_count = col("n_shingles") - coalesce("own", lit(0))
    counts_df = (
        member_sets_df.join(unshared_counts.lookup(), "node", "left")
        .withColumn("shared", shared_count)
        .drop("own")
    )
    return stage(
        workspace,
        counts_df.filter(col("shared") / col("n_shingles") >= similarity),
        "hopeful",
    )


def _sketch_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=1 << 20):
        shingle_sets = compute_shingle_sets(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        registers = setsketch.compute_sketches(
            np.concatenate(shingle_sets).view(np.uint64), sizes
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOC_KEY},
                "n_shingles": sizes,
                "set_key": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "registers": [row.tobytes() for row in registers],
            }
        )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts for the shuffle; a compressed text is a third of the size of its shingle hashes."""
    compress = zstandard.ZstdCompressor().compress
    for batch in slice_batches(batches):
        compressed = pa.array(
            map(compress, batch["text"].cast(pa.binary()).to_pylist()), pa.binary()
        )
        yield batch.drop_columns("text").append_column("packed", compressed)


def _decompress_to_shingles(
    compressed: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    return compute_shingle_sets(
        pa.array(
            map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist()),
            pa.string(),
        ),
        width,
    )


def _shingle_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "packed", size=1 << 20):
        shingle_sets = _decompress_to_shingles(batch["packed"], width)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": to_list_array(
                    np.concatenate(shingle_sets), list(map(len, shingle_sets))
                ),
            }
        )


def _filter_pairs_by_sketch(
    similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        registers = (_registers(batch[f"{side}_registers"]) for side in "ab")
        sizes = (batch[f"{side}_n_shingles"].to_numpy() for side in "ab")
        _, evidence = setsketch.estimate_jaccard(*registers, *sizes, similarity)
        yield batch.select(["a", "b"]).filter(evidence < EVIDENCE_THRESHOLD)


def _filter_pairs_by_jaccard(
    similarity: float, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "a_packed", size=1 << 20):
        pairs = zip(
            _decompress_to_shingles(batch["a_packed"], width),
            _decompress_to_shingles(batch["b_packed"], width),
        )
        yield batch.select(["a", "b"]).filter(
            [_jaccard(left, [right])[0] >= similarity for left, right in pairs]
        )


def _tile_links(similarity: float, width: int, tile: pa.Table) -> pa.Table:
    """Return a minimal set of edges (a spanning forest) connecting the matching components in a tile."""
    block, component, sizes, shared_counts = (
        tile[name].to_numpy() for name in ("block", "component", "n_shingles", "shared")
    )
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    band = tile["bucket"][0].as_py() & 255
    registers = _registers(tile["registers"])
    low_rows = np.flatnonzero(block == low_block)
    high_rows = np.flatnonzero(block == high_block)
    is_candidate = (component[low_rows, None] != component[high_rows]) & (
        (low_block < high_block) | (low_rows[:, None] < high_rows)
    )
    max_overlap = np.minimum(shared_counts[low_rows, None], shared_counts[high_rows])
    is_candidate &= (
        max_overlap / (sizes[low_rows, None] + sizes[high_rows] - max_overlap)
        >= similarity
    )
    # Skip pairs that match on an earlier band; they are compared in that band's bucket.
    for band_hashes in rolling_hashes(registers.T, REGISTERS_PER_BAND)[
        : band * REGISTERS_PER_BAND : REGISTERS_PER_BAND
    ]:
        is_candidate &= band_hashes[low_rows, None] != band_hashes[high_rows]
    rows, columns = np.nonzero(is_candidate)
    component = component.copy()
    shingle_sets = _decompress_to_shingles(tile["packed"], width) if len(rows) else []
    edges = []
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        left_rows = low_rows[rows[start:][:_PAIR_BATCH_SIZE]]
        right_rows = high_rows[columns[start:][:_PAIR_BATCH_SIZE]]
        _, evidence = setsketch.estimate_jaccard(
            registers[left_rows],
            registers[right_rows],
            sizes[left_rows],
            sizes[right_rows],
            similarity,
        )
        is_likely = evidence < EVIDENCE_THRESHOLD
        for left in np.unique(left_rows[is_likely]):
            candidates = right_rows[
                is_likely
                & (left_rows == left)
                & (component[right_rows] != component[left])
            ]
            matches = candidates[
                _jaccard(
                    shingle_sets[left], [shingle_sets[right] for right in candidates]
                )
                >= similarity
            ]
            for matched_component in np.unique(component[matches]):
                edges.append((component[left], matched_component))
                component[component == matched_component] = component[left]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))


def _jaccard(query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    """Compute the exact Jaccard similarity between a sorted, non-empty set and each candidate set."""
    sizes = np.array([len(candidate) for candidate in candidates], np.int64)
    elements = np.concatenate([query[:0], *candidates])
    in_query = pc.is_in(elements, pa.array(query)).to_numpy(zero_copy_only=False)
    intersection_sizes = np.diff(
        lengths_to_offsets(in_query)[lengths_to_offsets(sizes)]
    )
    return intersection_sizes / (len(query) + sizes - intersection_sizes)


def _registers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), setsketch.REGISTER_TYPE).reshape(
        -1, setsketch.NUM_REGISTERS
    )
