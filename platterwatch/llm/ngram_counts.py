"""Corpus-wide n-gram counts for every token, computed without exploding to one row per token.

The corpus is stored in **blocks** of a few megabytes of tokens. For each n-gram length, a block's distinct
n-grams and local counts are hash-partitioned into **shards**. Each shard sums the counts and returns the totals
to every block in request order. Even the most frequent n-gram therefore costs only one entry per block, and
nothing is broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, monotonically_increasing_id, size

from platterwatch.llm.tables import stage, compute_task_count
from platterwatch.llm.words import (
    GOLDEN_RATIO_64,
    slice_batches,
    mix64,
    lengths_to_offsets,
    split_words,
)
from platterwatch.workspace import Workspace

BLOCK_BYTES = 4 << 20
TOKENS_PER_SHARD = 500_000

_BLOCKS_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>, vocabulary binary, tokens binary"
_REQUESTS_SCHEMA = "shard long, block long, keys binary, small binary, large binary"
_RESPONSES_SCHEMA = (
    "shard long, block long, small binary, large binary, n_distinct long"
)
# Sentinel hashes for the start-of-text and end-of-text tokens.
_START, _END = np.uint64(2), np.uint64(4)
_OVERFLOW_MARKER = 255


class TokenBlock(NamedTuple):
    """A block of documents and their token hashes: each document's words followed by an end-of-text token."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, row: int) -> Self:
        doc_ids, training, lengths = (
            rows[name][row].values for name in ("doc_ids", "training", "lengths")
        )
        byte_planes = pa.decompress(
            rows["tokens"][row].as_buffer(), 4 * pc.sum(lengths).as_py(), "zstd"
        )
        token_ids = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )
        vocabulary = np.frombuffer(rows["vocabulary"][row].as_py(), "<u8")
        return cls(
            doc_ids,
            training.to_numpy(zero_copy_only=False),
            lengths.to_numpy(),
            vocabulary[token_ids],
        )

    def before(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.lengths)[:-1]] = fill_value
        return shifted

    def keys(self, length: int) -> np.ndarray:
        """Return a 63-bit hash of the n-gram ending at each token, padded at the start of a document."""
        hashes = self.tokens
        for _ in range(1, length):
            hashes = mix64(self.before(hashes, _START) * GOLDEN_RATIO_64 + self.tokens)
        return (hashes >> np.uint64(1)).view(np.int64)


class NgramCounts(NamedTuple):
    """A block's n-grams of one length: the id of the n-gram ending at each token, and the training count per id."""

    ids: np.ndarray
    counts: np.ndarray


class TrainingTotals(NamedTuple):
    """Document, token and distinct token counts for the training set."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class CountedCorpus:
    """A tokenized corpus and its n-gram counts."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    totals: TrainingTotals

    def map_blocks(
        self, function: Callable[[TokenBlock, list[NgramCounts]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``function`` to each block and its n-gram counts, ordered by increasing n-gram length."""
        order = self.order

        def apply_to_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = TokenBlock.read(rows, 0)
            responses = responses.sort_by("shard")
            ngrams = []
            for length in range(1, order + 1):
                _, ngram_ids = np.unique(block.keys(length), return_inverse=True)
                ngrams.append(
                    NgramCounts(
                        ngram_ids,
                        _decode_counts(responses.filter(pc.field("length") == length)),
                    )
                )
            return function(block, ngrams)

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(apply_to_block, schema)
        )


def count_ngrams(workspace: Workspace, texts: DataFrame, order: int) -> CountedCorpus:
    """Count n-grams up to length ``order`` in the rows where ``training`` is true.

    ``texts`` must have the columns ``doc_id``, ``text`` and ``training``.
    """
    blocks_df = texts.mapInArrow(_pack_blocks, _BLOCKS_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )
    training_lengths = F.filter("lengths", lambda _, index: col("training")[index])
    blocks = stage(
        workspace,
        blocks_df,
        "blocks",
        documents=F.sum(size(training_lengths)),
        **{
            name: F.sum(
                aggregate(
                    lengths, lit(0).cast("long"), lambda total, length: total + length
                )
            )
            for name, lengths in (
                ("tokens", training_lengths),
                ("all_tokens", "lengths"),
            )
        },
    )
    training_docs, training_tokens, total_tokens = (
        blocks.measures[name] or 0 for name in ("documents", "tokens", "all_tokens")
    )
    shards = compute_task_count(workspace.spark, total_tokens, TOKENS_PER_SHARD)
    responses_by_length = {}
    # Process one n-gram length at a time so that only one shuffle is on disk at once.
    for length in range(order, 0, -1):
        requests_df = blocks.rows.mapInArrow(
            partial(_build_count_requests, length, shards), _REQUESTS_SCHEMA
        )
        responses_df = (
            requests_df.repartition(shards, "shard")
            .groupBy("shard")
            .applyInArrow(_aggregate_count_requests, _RESPONSES_SCHEMA)
        )
        responses_df = responses_df.withColumn("length", lit(length))
        responses_by_length[length] = stage(
            workspace, responses_df, "counts", n_distinct=F.sum("n_distinct")
        )
    totals = TrainingTotals(
        training_docs,
        training_tokens,
        responses_by_length[1].measures["n_distinct"] or 0,
    )
    corpus_dfs = blocks.rows, reduce(
        DataFrame.union, (table.rows for table in responses_by_length.values())
    )
    num_partitions = compute_task_count(workspace.spark, blocks.count, 1)
    return CountedCorpus(
        *(df.repartition(num_partitions, "block") for df in corpus_dfs), order, totals
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=BLOCK_BYTES):
        words = split_words(pc.ascii_lower(batch["text"]))
        token_ids = np.insert(
            words.ids, lengths_to_offsets(words.lengths)[1:], len(words.vocabulary)
        ).astype("<i4")
        # Split the ids into byte planes: the high bytes are mostly zero and compress best when contiguous.
        byte_planes = token_ids.view(np.uint8).reshape(-1, 4).T.tobytes()
        list_columns = {
            "doc_ids": batch["doc_id"],
            "training": batch["training"],
            "lengths": words.lengths.astype(np.int64) + 1,
        }
        yield pa.record_batch(
            {
                **{
                    name: pa.ListArray.from_arrays([0, len(batch)], values)
                    for name, values in list_columns.items()
                },
                "vocabulary": [
                    np.append(words.vocabulary_hashes(), _END).astype("<u8").tobytes()
                ],
                "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )


def _build_count_requests(
    length: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            block = TokenBlock.read(batch, row)
            flagged_keys = np.sort(
                block.keys(length).view(np.uint64) << np.uint64(1)
                | np.repeat(block.training, block.lengths)
            )
            keys = (flagged_keys >> np.uint64(1)).view(np.int64)
            run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
            keys = keys[run_starts]
            counts = np.add.reduceat(flagged_keys.view(np.int64) & 1, run_starts)
            shard_ids, shard_sizes = np.unique(
                (keys >> 32) * shards >> 31, return_counts=True
            )
            offsets = lengths_to_offsets(shard_sizes)
            block_ids = pa.repeat(batch["block"][row], len(shard_ids))
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "block": block_ids,
                    "keys": _split_to_binary_array(keys, offsets),
                    **_encode_counts(counts, offsets),
                }
            )


def _aggregate_count_requests(requests: pa.Table) -> pa.Table:
    _, ngram_ids = np.unique(
        _concat_binary_column(requests["keys"], np.int64), return_inverse=True
    )
    totals = np.bincount(ngram_ids, _decode_counts(requests)).astype(np.int64)
    offsets = lengths_to_offsets(pc.binary_length(requests["keys"]).to_numpy() // 8)
    n_distinct = np.zeros(len(requests), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    routing_columns = {name: requests[name] for name in ("shard", "block")}
    return pa.table(
        {
            **routing_columns,
            **_encode_counts(totals[ngram_ids], offsets),
            "n_distinct": n_distinct,
        }
    )


def _encode_counts(
    counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.BinaryArray]:
    """Encode slices of counts at one byte per count in ``small``, storing overflow values in full in ``large``."""
    is_large = counts >= _OVERFLOW_MARKER
    small_counts = np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8)
    return {
        "small": _split_to_binary_array(small_counts, offsets),
        "large": _split_to_binary_array(
            counts[is_large], lengths_to_offsets(is_large)[offsets]
        ),
    }


def _decode_counts(rows: pa.Table) -> np.ndarray:
    counts = _concat_binary_column(rows["small"], np.uint8).astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = _concat_binary_column(rows["large"], np.int64)
    return counts


def _split_to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def _concat_binary_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
