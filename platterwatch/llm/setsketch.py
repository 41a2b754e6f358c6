"""SetSketch: a mergeable, locality-sensitive summary of a set.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each element generates an
exponentially distributed value for every register. The register stores the minimum, quantised to a power of
``BASE``: ``floor(1 - log(minimum, BASE))``, clipped to 16 bits.
"""

import numpy as np

from platterwatch.llm.words import GOLDEN_RATIO_64, mix64, lengths_to_segment_ids

NUM_REGISTERS = 240
REGISTER_TYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0

_MAX_STEP = 64
_SIMILARITY_GRID = np.linspace(0, 1, 101)


def compute_sketches(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set, given the sets' concatenated 64-bit hashes and their sizes.

    Each element assigns ascending, exponentially spaced points to random registers, and stops once they exceed
    its set's largest register minimum. Most elements of a large set therefore draw only one point. The sketch
    of an empty set is all zeros.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = lengths_to_segment_ids(sizes)
    last_points = np.zeros(len(elements))
    num_drawn, step = 0, 1
    while len(elements):
        draws = mix64(
            elements
            + np.arange(num_drawn + 1, num_drawn + step + 1, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        low = (draws & np.uint64(0xFFFFFFFF)).view(np.int64)
        high = (draws >> np.uint64(32)).view(np.int64)
        points = np.log((high + 0.5) / 2**32) / -(RATE * NUM_REGISTERS)
        for row in points:
            row += last_points
            last_points = row
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * NUM_REGISTERS + (low * NUM_REGISTERS >> 32)).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(last_points < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = last_points[active]
        num_drawn, step = num_drawn + step, min(num_drawn // 2 + 1, _MAX_STEP)
    return np.clip(
        np.floor(1 - np.log(minima) / np.log(BASE)), 0, np.iinfo(REGISTER_TYPE).max
    ).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray,
    right: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity of pairs of non-empty sets, and the evidence that it is below ``threshold``.

    The estimate maximises the likelihood of the counts of greater, smaller and equal registers, given the set
    sizes. The evidence is a log-likelihood ratio: 0 if the estimate reaches ``threshold``, and infinite if
    the sizes alone rule that out.
    """
    num_greater = (left > right).sum(axis=1)[:, None]
    num_smaller = (left < right).sum(axis=1)[:, None]
    left_fraction = (left_size / (left_size + right_size))[:, None]
    max_jaccard = np.minimum(left_size, right_size) / np.maximum(left_size, right_size)
    candidates = np.column_stack(
        [np.minimum(max_jaccard, threshold), np.outer(max_jaccard, _SIMILARITY_GRID)]
    )
    p_greater = _prob_register_greater(left_fraction - (1 - left_fraction) * candidates)
    p_smaller = _prob_register_greater(1 - left_fraction - left_fraction * candidates)
    log_likelihood = num_greater * np.log(p_greater) + num_smaller * np.log(p_smaller)
    log_likelihood += (NUM_REGISTERS - num_greater - num_smaller) * np.log(
        np.maximum(1 - p_greater - p_smaller, 1e-300)
    )
    estimate = candidates[np.arange(len(candidates)), log_likelihood.argmax(axis=1)]
    evidence = np.where(
        estimate >= threshold, 0, log_likelihood.max(axis=1) - log_likelihood[:, 0]
    )
    return estimate, np.where(max_jaccard < threshold - 1e-12, np.inf, evidence)


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the greater register, given the fraction of the union exclusive to it."""
    return np.maximum(
        -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-300
    )
