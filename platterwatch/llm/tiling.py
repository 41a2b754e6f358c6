"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on sequences of 64-bit hashes."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from platterwatch.llm.words import GOLDEN_RATIO_64, lengths_to_offsets

_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class Tile(NamedTuple):
    """A contiguous run of tokens common to an item and a text."""

    item_start: int
    text_start: int
    length: int


class RollingHashSequence:
    """A sequence with prefix sums for computing the hash of any window in constant time."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))),
            ]
        )
        self._shifts = np.cumprod(np.full(len(hashes), _HASH_BASE_INVERSE))

    def windows(self, width: int, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the windows that contain no marked token."""
        marked_counts = lengths_to_offsets(marked)
        starts = np.flatnonzero(marked_counts[width:] == marked_counts[:-width])
        return (
            starts,
            (self._sums[starts + width] - self._sums[starts]) * self._shifts[starts],
        )


def find_greedy_tiles(
    item: RollingHashSequence, text: RollingHashSequence, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until none of at least ``min_match`` remains.

    Ties are broken by earliest position in the item, then in the text. The search length starts at the
    item's length and halves on each pass, so long runs are marked before short ones are searched for.
    """
    item_marked = np.zeros(len(item.hashes), bool)
    text_marked = np.zeros(len(text.hashes), bool)
    tiles = []
    width = 2 * max(len(item_marked), min_match)
    while width > min_match and not item_marked.all():
        width = max(width // 2, min_match)
        heap = sorted(
            _find_maximal_matches(
                item.windows(width, item_marked),
                text.windows(width, text_marked),
                width,
            )
        )
        while heap:
            neg_length, item_start, text_start = heapq.heappop(heap)
            item_span = slice(item_start, item_start - neg_length)
            text_span = slice(text_start, text_start - neg_length)
            matchable = (
                ~item_marked[item_span]
                & ~text_marked[text_span]
                & (item.hashes[item_span] == text.hashes[text_span])
            )
            if matchable.all():
                item_marked[item_span] = text_marked[text_span] = True
                tiles.append(Tile(item_start, text_start, -neg_length))
            elif matchable.any():
                for start, end in (
                    np.flatnonzero(np.diff(matchable, prepend=False, append=False))
                    .reshape(-1, 2)
                    .tolist()
                ):
                    if end - start >= width:
                        heapq.heappush(
                            heap, (start - end, item_start + start, text_start + start)
                        )
    return sorted(tiles)


def _find_maximal_matches(
    item_windows: tuple[np.ndarray, np.ndarray],
    text_windows: tuple[np.ndarray, np.ndarray],
    width: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, item_start, text_start)`` for every maximal run of matching windows."""
    is_shared = np.isin(text_windows[1], item_windows[1])
    text_starts_by_hash = defaultdict(list)
    for start, window_hash in zip(
        text_windows[0][is_shared].tolist(), text_windows[1][is_shared].tolist()
    ):
        text_starts_by_hash[window_hash].append(start)
    item_hash_by_start = (
        dict(zip(item_windows[0].tolist(), item_windows[1].tolist()))
        if text_starts_by_hash
        else {}
    )
    open_runs: dict[int, int] = {}
    for position in range(max(item_hash_by_start, default=-2) + 2):
        offsets = (
            start - position
            for start in text_starts_by_hash.get(item_hash_by_start.get(position), ())
        )
        next_runs = {offset: open_runs.pop(offset, position) for offset in offsets}
        yield from (
            (start - position + 1 - width, start, start + offset)
            for offset, start in open_runs.items()
        )
        open_runs = next_runs
