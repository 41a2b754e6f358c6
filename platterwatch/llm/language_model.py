"""A trigram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of its unigram,
bigram and trigram. The weights depend on the token's **bucket**: the length of its longest context seen in
training, and that context's frequency, binned by powers of two. They are fitted by expectation-maximisation (EM)
on held-out counts: each training document in turn is subtracted from the counts and predicted from the rest.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platterwatch.llm.documents import sanitize_text
from platterwatch.llm.ngram_counts import (
    TokenBlock,
    NgramCounts,
    TrainingTotals,
    count_ngrams,
)
from platterwatch.llm.tables import stage
from platterwatch.llm.words import lengths_to_offsets, lengths_to_segment_ids
from platterwatch.workspace import Workspace, spread

NGRAM_ORDER = 3
FREQUENCY_CLASSES = 64
# EM stops when the held-out log-likelihood per token improves by less than this.
EM_TOLERANCE = 1e-8
# Number of log2 bins per estimate, relative to the token's largest. Tokens with the same bins share a histogram cell.
_OCTAVES = 16
_SHARE_COLUMNS = [f"share_{length}" for length in range(NGRAM_ORDER + 1)]
_CELLS_SCHEMA = ", ".join(
    ["cell long", "tokens long", *(f"{name} double" for name in _SHARE_COLUMNS)]
)
_SCORES_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, unigram_score double, score double"


class ScoringResult(NamedTuple):
    """Document scores, training totals, and weights indexed by context length, frequency class and n-gram length."""

    rows: DataFrame
    totals: TrainingTotals
    weights: np.ndarray


def score_texts(docs: DataFrame, training: Column) -> ScoringResult:
    """Train the model on the rows where ``training`` is true, and score every row.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. Each output row has
    ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
    probability of the whole text) and ``unigram_score`` (the same under an add-one unigram baseline).
    All out-of-vocabulary words share one probability. A null or empty text has only the end token, and a null
    ``training`` is false. Duplicate rows are each counted, and null ids pass through. Without training rows every
    score is 0, and empty input gives an empty result. Other columns are ignored, and texts are never truncated.
    N-grams are identified by 63-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        training.eqNullSafe(True).alias("training"),
    )
    with Workspace(spark, "ngrams") as workspace:
        corpus = count_ngrams(workspace, spread(texts), NGRAM_ORDER)
        block_histograms = corpus.map_blocks(
            partial(_build_held_out_histogram, corpus.totals), _CELLS_SCHEMA
        )
        histogram = block_histograms.groupBy("cell").agg(
            *(F.sum(name).alias(name) for name in ["tokens", *_SHARE_COLUMNS])
        )
        weights = fit_interpolation_weights(
            stage(workspace, histogram, "cells").rows.toArrow().sort_by("cell")
        )
        scores = corpus.map_blocks(
            partial(_score_block, corpus.totals, weights), _SCORES_SCHEMA
        )
        return ScoringResult(
            stage(Workspace(spark, "text-scores"), scores, "scores").rows,
            corpus.totals,
            weights,
        )


def fit_interpolation_weights(histogram: pa.Table) -> np.ndarray:
    """Run EM to convergence on the histogram of held-out tokens, which has a bounded number of cells.

    Each bucket also gets a pseudo-count of one token, distributed like all tokens with its context length.
    This keeps the weights positive and defines them for empty buckets.
    """
    token_counts = histogram["tokens"].to_numpy()
    buckets = histogram["cell"].to_numpy() // _OCTAVES ** (NGRAM_ORDER + 1)
    estimates = (
        np.array([histogram[name].to_numpy() for name in _SHARE_COLUMNS]) / token_counts
    )
    uniform_prior = _normalise(np.tri(NGRAM_ORDER + 1))[:, None, :]
    weights, log_likelihood = (
        np.repeat(uniform_prior, FREQUENCY_CLASSES, axis=1),
        -np.inf,
    )
    while len(token_counts):
        terms = weights.reshape(-1, NGRAM_ORDER + 1)[buckets].T * estimates
        mixtures = terms.sum(axis=0)
        prev_log_likelihood = log_likelihood
        log_likelihood = np.average(np.log(mixtures), weights=token_counts)
        if log_likelihood - prev_log_likelihood < EM_TOLERANCE:
            break
        posterior_sums = [
            np.bincount(buckets, term * token_counts / mixtures, weights[..., 0].size)
            for term in terms
        ]
        expected_counts = np.transpose(posterior_sums).reshape(weights.shape)
        weights = _normalise(
            expected_counts
            + _normalise(expected_counts.sum(axis=1, keepdims=True) + uniform_prior)
        )
    return weights


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def _estimate_token_probabilities(
    block: TokenBlock, counts: list[np.ndarray], totals: TrainingTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and estimates (uniform to trigram), given the counts of the n-grams ending at it."""
    estimates = np.empty((NGRAM_ORDER + 1, len(block.tokens)))
    estimates[0], estimates[1] = 1 / (totals.vocabulary + 1), counts[0] / np.maximum(
        totals.tokens, 1
    )
    buckets = np.broadcast_to(
        (totals.tokens > 0) * FREQUENCY_CLASSES, len(block.tokens)
    )
    for length in range(2, NGRAM_ORDER + 1):
        context_counts = block.before(counts[length - 2], totals.documents)
        estimates[length] = counts[length - 1] / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0,
            length * FREQUENCY_CLASSES + np.frexp(context_counts)[1],
            buckets,
        )
    return buckets, estimates


def _build_held_out_histogram(
    totals: TrainingTotals, block: TokenBlock, ngrams: list[NgramCounts]
) -> pa.Table:
    """Build a histogram of the block's training tokens, each estimated with its own document held out."""
    doc_indices = lengths_to_segment_ids(block.lengths)
    held_out_counts = []
    for ids, counts in ngrams:
        _, inverse, in_doc_counts = np.unique(
            doc_indices << 32 | ids, return_inverse=True, return_counts=True
        )
        held_out_counts.append(counts[ids] - in_doc_counts[inverse])
    held_out_totals = TrainingTotals(
        totals.documents - 1,
        totals.tokens - block.lengths[doc_indices],
        totals.vocabulary,
    )
    cells, estimates = (
        values[..., block.training[doc_indices]]
        for values in _estimate_token_probabilities(
            block, held_out_counts, held_out_totals
        )
    )
    shares = estimates / estimates.max(axis=0)
    for share in shares:
        cells = (
            cells * _OCTAVES
            + 1
            - np.frexp(np.maximum(share, 2.0 ** (1 - _OCTAVES)))[1].astype(np.int64)
        )
    encoded = pa.array(cells).dictionary_encode()
    ids = encoded.indices.to_numpy()
    share_sums = {
        name: np.bincount(ids, share).astype(float)
        for name, share in zip(_SHARE_COLUMNS, shares)
    }
    return pa.table(
        {"cell": encoded.dictionary, "tokens": np.bincount(ids), **share_sums}
    )


def _score_block(
    totals: TrainingTotals,
    weights: np.ndarray,
    block: TokenBlock,
    ngrams: list[NgramCounts],
) -> pa.Table:
    counts = [counts[ids] for ids, counts in ngrams]
    buckets, estimates = _estimate_token_probabilities(block, counts, totals)
    token_metrics = {
        "n_known": (counts[0] > 0).astype(np.int64),
        "unigram_score": np.log10(
            (counts[0] + 1) / (totals.tokens + totals.vocabulary + 1)
        ),
        "score": np.log10(
            np.einsum(
                "ij,ji->i", weights.reshape(-1, NGRAM_ORDER + 1)[buckets], estimates
            )
        ),
    }
    doc_metrics = {
        name: np.add.reduceat(values, lengths_to_offsets(block.lengths)[:-1])
        for name, values in token_metrics.items()
    }
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": block.lengths,
            **doc_metrics,
        }
    )
