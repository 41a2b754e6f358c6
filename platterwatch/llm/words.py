"""Cutting batches of text into words and hashing them, with array operations inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that a slice holds about ``size`` bytes of a column. A row is never cut."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        firsts = np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // size, prepend=-1)
        )
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, end - first)
    # Workers outlive their tasks, and would hold on to what Arrow has freed while the JVM needs it.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def distinct_pairs(
    firsts: np.ndarray, seconds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of integers below 2**31, in ascending order."""
    packed = np.sort(firsts.astype(np.int64) << 32 | seconds)
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return packed >> 32, packed & 0xFFFFFFFF


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as an Arrow list each."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash, modulo 2**64, of every ``width`` consecutive values."""
    count = max(len(values) - width + 1, 0)
    hashes = values[:count].astype(np.uint64)
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += values[step : step + count]
    return hashes


class TokenizedTexts(NamedTuple):
    """The words of several texts, one text after the other, as indexes into their vocabulary."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    lengths: np.ndarray

    def rows(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return lengths_to_segment_ids(self.lengths)

    def vocabulary_hashes(self) -> np.ndarray:
        spellings = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which is the same in every task."""
        return self.vocabulary_hashes()[self.ids]

    def ngrams(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the hash of every ``width`` consecutive words that lie in one text."""
        rows = self.rows()
        windows = rolling_hashes(hashes, width)
        inside = rows[: len(windows)] == rows[width - 1 :]
        return rows[: len(windows)][inside], windows[inside]


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    return _drop_empty_words(_split_and_encode(texts))


def split_normalised_words(texts: pa.StringArray) -> TokenizedTexts:
    """Like ``split_words``, but in lower case and with only the letters, marks and digits of each word."""
    spelled = _split_and_encode(texts)
    bare = pc.replace_substring_regex(
        pc.utf8_lower(spelled.vocabulary), r"[^\pL\pM\pN]+", ""
    ).dictionary_encode()
    return _drop_empty_words(
        TokenizedTexts(
            bare.dictionary, bare.indices.to_numpy()[spelled.ids], spelled.lengths
        )
    )


def _split_and_encode(texts: pa.StringArray) -> TokenizedTexts:
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lists.value_lengths().to_numpy()
    )


def _drop_empty_words(words: TokenizedTexts) -> TokenizedTexts:
    blank = pc.index(words.vocabulary, "").as_py()
    if blank < 0:
        return words
    is_blank = words.ids == blank
    lost = np.bincount(words.rows()[is_blank], minlength=len(words.lengths))
    return TokenizedTexts(words.vocabulary, words.ids[~is_blank], words.lengths - lost)
