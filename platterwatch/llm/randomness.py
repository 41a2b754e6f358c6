"""Statistical tests of whether a token's characters are independent and uniformly distributed over its alphabet."""

import math
from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Alphabets used to encode secret keys, smallest first.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
MIN_KEY_BITS = 80
# Assumed minimum per-character contribution of ordinary text to the combined chi-squared. Identifiers add over 1.
ORDINARY_EFFECT = 0.9


class RandomnessResult(NamedTuple):
    """P-values under the random-token and ordinary-text hypotheses.

    ``p_random`` is the probability that a random token looks less random than this one, and ``p_ordinary``
    the probability that an ordinary token looks more random.
    """

    p_random: float
    p_ordinary: float


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that covers the token, or None for a plain word or one that cannot hold a key."""
    if token.isalpha() and (token[1:].islower() or token.isupper()):
        return None
    characters = set(token)
    name = next(
        (name for name, alphabet in ENCODINGS.items() if characters.issubset(alphabet)),
        None,
    )
    return (
        name
        if name and len(token) * math.log2(len(ENCODINGS[name])) >= MIN_KEY_BITS
        else None
    )


def run_randomness_tests(token: str, alphabet: str) -> RandomnessResult:
    """Combine the tests into one chi-squared statistic and compute its p-value under both hypotheses.

    Under the ordinary-text hypothesis the non-centrality grows with token length, so a short token is only
    weak evidence of a key, however uniform it is.
    """
    values = [alphabet.index(character) for character in token]
    class_chi_squared, class_dof = chi_squared_uniformity(
        Counter(map(_classify_character, token)),
        Counter(map(_classify_character, alphabet)),
    )
    symbol_z_score = _chi_squared_to_z_score(
        *chi_squared_uniformity(Counter(token), Counter(alphabet))
    )
    chi_squared = (
        class_chi_squared
        + symbol_z_score**2
        + runs(values, len(alphabet)) ** 2
        + serial_correlation(values, len(alphabet)) ** 2
    )
    dof = class_dof + 3
    # The square root of a non-central chi-squared variable is approximately normal, with variance at most one.
    ordinary_mean = math.sqrt(ORDINARY_EFFECT * len(token) + dof - 1)
    return RandomnessResult(
        _normal_upper_tail(_chi_squared_to_z_score(chi_squared, dof)),
        _normal_upper_tail(ordinary_mean - math.sqrt(chi_squared)),
    )


def chi_squared_uniformity(
    observed: Counter, cell_weights: Counter
) -> tuple[float, int]:
    """Return Pearson's chi-squared and its degrees of freedom for observed counts against relative cell weights."""
    scale = observed.total() / cell_weights.total()
    return (
        sum(count**2 / (cell_weights[cell] * scale) for cell, count in observed.items())
        - observed.total(),
        len(cell_weights) - 1,
    )


def runs(values: list[int], alphabet_size: int) -> float:
    """Return the z-score of a runs test that splits the alphabet into its lower and upper halves."""
    transitions = sum(
        (2 * previous < alphabet_size) != (2 * current < alphabet_size)
        for previous, current in zip(values, values[1:])
    )
    return (2 * transitions - (len(values) - 1)) / math.sqrt(len(values) - 1)


def serial_correlation(values: list[int], alphabet_size: int) -> float:
    """Return the z-score of the lag-1 autocorrelation."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    cross_product_sum = sum(
        (previous - mean) * (current - mean)
        for previous, current in zip(values, values[1:])
    )
    return cross_product_sum / variance / math.sqrt(len(values) - 1)


def _classify_character(character: str) -> tuple[bool, bool, bool]:
    return character.isalpha(), character.isupper(), character in "aeiouAEIOU"


def _chi_squared_to_z_score(chi_squared: float, dof: int) -> float:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (math.cbrt(chi_squared / dof) - 1 + variance) / math.sqrt(variance)


def _normal_upper_tail(z_score: float) -> float:
    return math.erfc(z_score / math.sqrt(2)) / 2
