"""Check which pieces can be adjacent under byte-pair encoding (BPE).

BPE repeatedly merges the highest-scoring adjacent pair, leftmost on ties, until no pair forms a vocabulary piece.
A segmentation is the BPE result if and only if the same holds for each adjacent pair in isolation (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023), so a left-to-right search needs to look back only one piece.
"""

import math
from collections.abc import Callable, Mapping
from functools import cache, lru_cache
from itertools import pairwise

PAIR_CACHE_SIZE = 200_000


def make_adjacency_check(scores: Mapping[str, float]) -> Callable[[str, str], bool]:
    """Return a predicate for whether BPE leaves two pieces adjacent. An empty left piece means no predecessor."""

    @cache
    def trace_merges(piece: str) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) for each step of merging a piece's characters."""
        parts, steps = list(piece), []
        while True:
            pair_scores = [
                scores.get(first + second, -math.inf)
                for first, second in pairwise(parts)
            ]
            steps.append(
                (parts[0], parts[-1], best_score := max(pair_scores, default=-math.inf))
            )
            if best_score == -math.inf:
                return steps
            index = pair_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    @lru_cache(PAIR_CACHE_SIZE)
    def is_valid_pair(left: str, right: str) -> bool:
        if not left or trace_merges(right)[-1][0] != right:
            return trace_merges(right)[-1][0] == right
        left_steps = iter(trace_merges(left))
        right_steps = iter(trace_merges(right))
        (_, left_suffix, left_score), (right_prefix, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = scores.get(left_suffix + right_prefix, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_prefix, _, right_score = next(right_steps)
            elif left_score > -math.inf:
                _, left_suffix, left_score = next(left_steps)
            else:
                return True

    return is_valid_pair
