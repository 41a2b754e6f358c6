"""Hashed word and character n-gram features, and a softmax classifier over their averaged embeddings.

This is the model of Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), with
the subwords of Bojanowski et al., "Enriching Word Vectors with Subword Information" (2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platterwatch.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    lengths_to_segment_ids,
)

NGRAM_LENGTHS = (3, 4, 5)


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes * GOLDEN_RATIO_64 >> np.uint64(64 - bits)).astype(np.int32)


def subwords(words: TokenizedTexts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract a vocabulary's features: each whole word, and the character n-grams of ``<word>``.

    Returns the word index and the hash bucket (out of ``2 ** bits``) of every feature.
    """
    padded_words = pc.binary_join_element_wise("<", words.vocabulary, ">", "")
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(padded_words)], padded_words), ""
    )[0].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    char_to_word = lengths_to_segment_ids(
        pc.utf8_length(padded_words).to_numpy()
    ).astype(np.int32)
    word_ids = [np.arange(len(padded_words), dtype=np.int32)]
    buckets = [hash_to_bucket(words.vocabulary_hashes(), bits)]
    hashes = code_points.astype(np.uint64)
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = hashes[:-1]
        hashes *= GOLDEN_RATIO_64
        hashes += code_points[length - 1 :]
        if length in NGRAM_LENGTHS:
            start_word = char_to_word[: len(hashes)]
            end_word = char_to_word[length - 1 :]
            within_word = start_word == end_word
            word_ids.append(start_word[within_word])
            buckets.append(hash_to_bucket(hashes, bits)[within_word])
    return np.concatenate(word_ids), np.concatenate(buckets)


class FeatureBags:
    """The weighted features of a batch of texts, stored as a product of two sparse matrices.

    A text is a bag of terms (``texts[i]`` contains ``terms[i]``) and a term is a bag of features
    (``owners[j]`` contains ``features[j]`` with ``weights[j]``), so a word is expanded into features only
    once, however often it occurs. Every text must have a non-zero total weight.
    """

    def __init__(
        self,
        texts: np.ndarray,
        terms: np.ndarray,
        owners: np.ndarray,
        features: np.ndarray,
        weights: np.ndarray | float,
    ):
        self.texts, self.terms, self.owners, self.features = (
            indexes.astype(np.int32, copy=False)
            for indexes in (texts, terms, owners, features)
        )
        self.weights = weights
        self._term_count = max(terms.max(), owners.max()) + 1
        self._mass = self._total(np.ones(len(features), np.float32))

    def _total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.texts,
            np.bincount(self.owners, self.weights * values, self._term_count)[
                self.terms
            ],
        )

    def average(self, feature_values: np.ndarray) -> np.ndarray:
        """Return the weighted average of per-feature values for each text."""
        return self._total(feature_values[self.features]) / self._mass

    def share_out(self, text_values: np.ndarray) -> np.ndarray:
        """Distribute per-text values over the features by weight (the transpose of ``average``)."""
        term_values = np.bincount(
            self.terms, (text_values / self._mass)[self.texts], self._term_count
        )
        return np.bincount(self.features, self.weights * term_values[self.owners])

    def compact(self) -> np.ndarray:
        """Reindex the features in place to consecutive ids from 0, and return their original ids."""
        original_ids, new_ids = np.unique(self.features, return_inverse=True)
        self.features = new_ids.astype(np.int32)
        return original_ids


class BagSoftmax(NamedTuple):
    """Feature embeddings, and a two-class linear softmax over a text's average embedding."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_odds(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return each feature's log-odds of class 1. The layers are linear, so a text's log-odds are their average."""
        return self.embeddings[features] @ (self.output[:, 1] - self.output[:, 0]) + (
            self.bias[1] - self.bias[0]
        )


def predict_probability(bags: FeatureBags, log_odds: np.ndarray) -> np.ndarray:
    """Return the softmax probability of class 1 for each text."""
    return np.exp(-np.logaddexp(0, -bags.average(log_odds)))


class SgdConfig(NamedTuple):
    """Hyperparameters for stochastic gradient descent.

    Steps are scaled as in AdaGrad, with the squared-gradient accumulator initialised to ``damping``. Low damping
    learns rare features as fast as common ones; high damping prevents overfitting to individual texts.
    """

    dimensions: int = 10
    batch_rows: int = 32
    steps: int = 600
    rate: float = 1.0
    damping: float = 1e-6
    seed: int = 0


def train(
    batches: Sequence[tuple[FeatureBags, np.ndarray]],
    feature_count: int,
    config: SgdConfig,
) -> BagSoftmax:
    """Jointly train the embeddings and the softmax on minibatches of feature bags and their 0/1 labels.

    Embeddings are initialised to zero, so unseen features carry no signal. With no examples, every score is 0.5.
    """
    rng = np.random.default_rng(config.seed)
    model = BagSoftmax(
        np.zeros((feature_count, config.dimensions), np.float32),
        rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
            np.float32
        ),
        np.zeros(2, np.float32),
    )
    embeddings, output, bias = model
    embedding_accum = np.full(feature_count, config.damping, np.float32)
    output_accum = bias_accum = config.damping
    batch_feature_ids = [bags.compact() for bags, _ in batches]
    epochs = [
        rng.permutation(len(batches))
        for _ in range(0, config.steps, max(len(batches), 1))
    ]
    for batch_index in np.concatenate(epochs):
        (bags, labels), feature_ids = (
            batches[batch_index],
            batch_feature_ids[batch_index],
        )
        errors = predict_probability(bags, model.log_odds(feature_ids)) - labels
        logit_grad = np.outer(bags.share_out(errors), [-1, 1]).astype(np.float32)
        embedding_grad = logit_grad @ output.T
        output_grad = embeddings[feature_ids].T @ logit_grad
        bias_grad = logit_grad.sum(0)
        embedding_accum[feature_ids] += np.einsum(
            "ij,ij->i", embedding_grad, embedding_grad
        )
        output_accum += np.square(output_grad).sum()
        bias_accum += np.square(bias_grad).sum()
        embeddings[feature_ids] -= (
            config.rate * embedding_grad / np.sqrt(embedding_accum[feature_ids, None])
        )
        output -= config.rate * output_grad / np.sqrt(output_accum)
        bias -= config.rate * bias_grad / np.sqrt(bias_accum)
    return model
