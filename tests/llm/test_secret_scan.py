"""Tests for secret scanning. All credentials here are fake."""

import base64
import hashlib
from collections import Counter

import pytest

from platterwatch.llm import randomness
from platterwatch.llm.randomness import ENCODINGS, run_randomness_tests, infer_encoding
from tests.llm.support import documents

NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "donaudampfschifffahrtsgesellschaft",
    "usr/local/lib/python3/dist/packages",
    "how-to-bake-bread-in-12-easy-steps",
    "MAX_CONNECTIONS_PER_HOST_2",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1b2" * 10,
    "1" + "0" * 28,
    base64.b64encode(b"plain words, only encoded. " * 20).decode(),
]


def test_statistics_and_inferred_encodings_match_hand_computed_values():
    assert randomness.chi_squared_uniformity(Counter("aaab"), Counter("abcd")) == (6, 3)
    assert randomness.runs([0, 1, 0, 1, 0], 2) == 2
    assert randomness.serial_correlation([1, 1, 1, 1, 1], 2) == 2
    assert [
        infer_encoding(token * 8)
        for token in ("ff0", "Q27", "aB3", "a+B", "a_B", "abc", "123", "a+_")
    ] == [
        *("hex", "base32", "base62", "base64", "base64url"),
        *[None] * 3,
    ]


@pytest.mark.parametrize("alphabet", ENCODINGS.values())
def test_rejection_rate_for_random_tokens_matches_significance_level(rng, alphabet):
    results = [
        run_randomness_tests("".join(rng.choices(alphabet, k=40)), alphabet)
        for _ in range(2000)
    ]
    assert (
        0.03 < sum(result.p_random < 0.05 for result in results) / len(results) < 0.08
    )
