"""Context-triggered piecewise hashes (fuzzy hashes), which remain similar when a text is edited.

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing" (2006). A
rolling hash of the last seven bytes ends a chunk about once per **block size**, so an edit shifts only nearby
boundaries. A **signature** has one character per chunk, and a fingerprint is ``size:signature:signature``,
for a block size chosen to fit the text and for twice that size. Signatures are never truncated. The hash
functions are custom, so these fingerprints are not compatible with those of other tools.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from platterwatch.llm.tables import stage
from platterwatch.llm.words import GOLDEN_RATIO_64, mix64
from platterwatch.workspace import Workspace

ROLLING_WINDOW_SIZE = 7
MIN_BLOCK_SIZE = 3
# Target length. Signatures have between half and twice this many characters, where the text allows.
SIGNATURE_LENGTH = 64
MAX_REPEATS = 3
MIN_COMMON_SUBSTRING_LENGTH = 7

_BASE64_ALPHABET = np.frombuffer(
    f"{ascii_uppercase}{ascii_lowercase}{digits}+/".encode(), np.uint8
)


def fingerprint(text: str | Column) -> Column:
    """Compute the fingerprint of the full text, regardless of length. Null or empty text gives ``3::``."""

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_fingerprint(text.as_py() or b"")
                for text in texts.cast(pa.large_binary())
            ],
            pa.string(),
        )

    return fingerprint_udf(text)


def fingerprint_similarity(left: str | Column, right: str | Column) -> Column:
    """Compute the similarity of two fingerprints, from 0 to 1 (identical), or null if either is null."""

    @arrow_udf("double")
    def similarity_udf(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        return pa.array(
            [compare_fingerprints(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return similarity_udf(left, right)


def compare_documents(
    docs: DataFrame, revision_col: str, other_id_col: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Compare each text with its revision in ``revision_col`` and with the document referenced by ``other_id_col``.

    Returns ``doc_id``, ``fingerprint``, ``revision_fingerprint``, ``near_revision``, ``near_other`` and a struct
    of the ``carried`` columns for each row. Texts are hashed once, and only fingerprints are shuffled. Null text
    is treated as empty. ``near_other`` is null if the other id is null or unmatched; if several texts share that id,
    the smallest fingerprint is used. Duplicate rows get the same result, and empty input gives an empty result.
    Other columns are ignored.
    """
    workspace = Workspace(docs.sparkSession, "fingerprints")
    hashed_df = docs.select(
        "doc_id",
        col(other_id_col).alias("other_id"),
        fingerprint("text").alias("fingerprint"),
        fingerprint(revision_col).alias("revision_fingerprint"),
        struct("doc_id", *carried).alias("carried"),
    )
    staged_df = stage(workspace, hashed_df, "fingerprints").rows
    by_id_df = staged_df.groupBy(col("doc_id").alias("other_id")).agg(
        F.min("fingerprint").alias("other_fingerprint")
    )
    return staged_df.join(
        stage(workspace, by_id_df, "others").lookup(), "other_id", "left"
    ).select(
        "doc_id",
        "fingerprint",
        "revision_fingerprint",
        fingerprint_similarity("fingerprint", "revision_fingerprint").alias(
            "near_revision"
        ),
        fingerprint_similarity("fingerprint", "other_fingerprint").alias("near_other"),
        "carried",
    )


def compute_fingerprint(data: bytes) -> str:
    """Compute the fingerprint of a byte string."""
    if not data:
        return f"{MIN_BLOCK_SIZE}::"
    windows = np.ndarray(
        len(data), "<u8", b"\xff" * ROLLING_WINDOW_SIZE + data, strides=1
    )
    rolling_hashes = mix64(windows >> np.uint64(64 - 8 * ROLLING_WINDOW_SIZE))
    block_size = (
        MIN_BLOCK_SIZE
        << ((len(data) - 1) // (MIN_BLOCK_SIZE * SIGNATURE_LENGTH)).bit_length()
    )
    fine = _compute_signature(rolling_hashes, block_size)
    coarse = None
    while len(fine) < SIGNATURE_LENGTH // 2 and block_size > MIN_BLOCK_SIZE:
        block_size //= 2
        fine, coarse = _compute_signature(rolling_hashes, block_size), fine
    while len(fine) > SIGNATURE_LENGTH * 2:
        block_size *= 2
        fine = _compute_signature(rolling_hashes, block_size)
        coarse = None
    return f"{block_size}:{fine}:{coarse or _compute_signature(rolling_hashes, 2 * block_size)}"


def compare_fingerprints(left: str, right: str) -> float:
    """Return the highest edit similarity between signatures of equal block size, or 0 if no block sizes match."""
    if left == right:
        return 1.0
    left_sigs = _parse_signatures(left)
    right_sigs = _parse_signatures(right)
    return max(
        (
            _edit_similarity(left_sigs[size], right_sigs[size])
            for size in left_sigs.keys() & right_sigs.keys()
        ),
        default=0.0,
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion distance using the bit-parallel longest common subsequence algorithm."""
    position_masks = dict.fromkeys(left + right, 0)
    for position, character in enumerate(left):
        position_masks[character] |= 1 << position
    row = full_mask = (1 << len(left)) - 1
    for character in right:
        matched = row & position_masks[character]
        row = ((row + matched) | (row - matched)) & full_mask
    return len(right) - len(left) + 2 * row.bit_count()


def _compute_signature(rolling_hashes: np.ndarray, block_size: int) -> str:
    chunk_starts = np.concatenate(
        [[0], np.flatnonzero(rolling_hashes[:-1] < 2**64 // block_size) + 1]
    )
    characters = _BASE64_ALPHABET[
        np.add.reduceat(rolling_hashes, chunk_starts) * GOLDEN_RATIO_64 >> np.uint64(58)
    ]
    run_ids = np.cumsum(np.concatenate([[True], characters[1:] != characters[:-1]]))
    excess_repeats = (
        np.flatnonzero(run_ids[MAX_REPEATS:] == run_ids[:-MAX_REPEATS]) + MAX_REPEATS
    )
    return (
        (np.delete(characters, excess_repeats) if len(excess_repeats) else characters)
        .tobytes()
        .decode()
    )


def _parse_signatures(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _edit_similarity(left: str, right: str) -> float:
    """Return the edit similarity, or 0 without a common substring, as unrelated signatures share characters by chance."""
    min_length = min(
        MIN_COMMON_SUBSTRING_LENGTH, max(2, min(len(left), len(right)) // 4)
    )
    if not any(
        left[start : start + min_length] in right
        for start in range(len(left) - min_length + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))
