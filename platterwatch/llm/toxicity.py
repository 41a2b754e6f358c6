"""Toxicity classifier: a linear softmax over a weighted average of subword embeddings.

Abuse may be only a few words in a text of any length, so an unweighted average would dilute the signal.
One pass over all labelled texts selects the **cues**: subwords that are significantly more common in
toxic texts. Each cue gets its own embedding and a confidence-based weight, while all other subwords
share one low-weight embedding. An unseen misspelling still contains most of the original word's cues.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sqrt

from platterwatch.llm.classifier import Classifier, fit, build_labelled_texts
from platterwatch.llm.subwords import FeatureBags, SgdConfig, subwords
from platterwatch.llm.tables import stage
from platterwatch.llm.words import (
    split_normalised_words,
    slice_batches,
    distinct_pairs,
    lengths_to_offsets,
    concat_ranges,
)
from platterwatch.workspace import Workspace, spread

BUCKET_BITS = 22
# A cue's weight is the Wilson lower bound, at this z-score, of its toxic rate in excess of the base rate.
CONFIDENCE = 3.0
MIN_CUE_WEIGHT = 0.05
PLAIN_WORD_WEIGHT = 1e-3
# Reserved ids for the non-cue features: one that occurs once per text, and one that occurs once per word.
_TEXT, _PLAIN_WORD, _FIRST_CUE = range(3)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_cues: int = 60_000,
    max_rows: int = 20_000,
    max_bytes: int = 48 << 20,
    descent: SgdConfig = SgdConfig(batch_rows=128, steps=1500),
) -> Classifier:
    """Train a toxicity classifier on the documents listed in ``labels`` (``doc_id`` and a 0/1 column).

    The top ``max_cues`` cues are selected from counts over all labelled texts. The embeddings and the softmax
    are then trained jointly on a sample of at most ``max_rows`` texts and ``max_bytes``. Texts are
    deduplicated, null labels and ids are ignored, and an id with conflicting labels is treated as toxic.
    With no labels, every text scores 0.5.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        examples = build_labelled_texts(workspace, docs, labels, label).rows
        buckets, weights = _select_cues(workspace, examples, max_cues)
        feature_count = _FIRST_CUE + len(buckets)
        featurizer = partial(_featurize, buckets, weights)
        return fit(examples, featurizer, feature_count, max_rows, max_bytes, descent)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Train on the labels and return the rows that score at or below the threshold, with all their columns.

    With no labels, nothing is dropped. Duplicate rows are either all kept or all dropped.
    """
    return fit_toxicity(docs, labels).below(docs, threshold)


def _select_cues(
    workspace: Workspace, examples: DataFrame, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the top cues in ascending order, and their weights."""
    partial_counts = spread(examples.select("text", "label")).mapInArrow(
        _count_subwords, "bucket int, texts long, toxic long"
    )
    totals = {name: F.sum(name) for name in ("texts", "toxic")}
    bucket_counts = partial_counts.groupBy("bucket").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    counts = stage(workspace, bucket_counts, "subwords", **totals)
    base_rate = (counts.measures["toxic"] or 0) / ((counts.measures["texts"] or 0) + 1)
    n_texts = col("texts").cast("double")
    n_toxic = col("toxic")
    z = CONFIDENCE
    lower_bound = (
        n_toxic
        + z**2 / 2
        - z * sqrt(n_toxic * (n_texts - n_toxic) / n_texts + z**2 / 4)
    ) / (n_texts + z**2)
    weighted = counts.rows.select(
        "bucket",
        ((lower_bound - base_rate) / (1 - base_rate)).cast("float").alias("weight"),
    )
    top_cues = (
        weighted.filter(col("weight") >= MIN_CUE_WEIGHT)
        .orderBy(desc("weight"), "bucket")
        .limit(max_cues)
    )
    cues = top_cues.toArrow().sort_by("bucket")
    return cues["bucket"].to_numpy(), cues["weight"].to_numpy()


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each subword's document frequency in a partition, over all texts and over toxic texts."""
    counts = np.zeros((1 << BUCKET_BITS, 2), np.int64)
    for batch in slice_batches(batches, size=512 << 10):
        words = split_normalised_words(batch["text"])
        subword_to_word, buckets = subwords(words, BUCKET_BITS)
        subwords_per_word = np.bincount(
            subword_to_word, minlength=len(words.vocabulary)
        )
        rows, word_ids = distinct_pairs(words.rows(), words.ids)
        expanded_buckets = buckets[np.argsort(subword_to_word, kind="stable")][
            concat_ranges(
                lengths_to_offsets(subwords_per_word)[word_ids],
                subwords_per_word[word_ids],
            )
        ]
        rows, row_buckets = distinct_pairs(
            np.repeat(rows, subwords_per_word[word_ids]), expanded_buckets
        )
        np.add.at(
            counts.reshape(-1), 2 * row_buckets + batch["label"].to_numpy()[rows], 1
        )
    seen = np.flatnonzero(counts[:, 0] | counts[:, 1])
    yield pa.record_batch(
        {
            "bucket": seen.astype(np.int32),
            "texts": counts[seen].sum(1),
            "toxic": counts[seen, 1],
        }
    )


def _featurize(
    cue_buckets: np.ndarray, cue_weights: np.ndarray, texts: pa.StringArray
) -> FeatureBags:
    """Represent each text as a bag of its distinct words, and each word as a bag of its cues."""
    words = split_normalised_words(texts)
    subword_to_word, buckets = subwords(words, BUCKET_BITS)
    is_cue = np.isin(buckets, cue_buckets, kind="table")
    cue_ids = np.searchsorted(cue_buckets, buckets[is_cue])
    rows, word_ids = distinct_pairs(words.rows(), words.ids)
    vocab_size = len(words.vocabulary)
    return FeatureBags(
        texts=np.concatenate([rows, np.arange(len(texts))]),
        terms=np.concatenate([word_ids, np.full(len(texts), vocab_size)]),
        owners=np.concatenate([subword_to_word[is_cue], np.arange(vocab_size + 1)]),
        features=np.concatenate(
            [_FIRST_CUE + cue_ids, np.full(vocab_size, _PLAIN_WORD), [_TEXT]]
        ),
        weights=np.concatenate(
            [cue_weights[cue_ids], np.full(vocab_size, PLAIN_WORD_WEIGHT), [1]],
            dtype=np.float32,
        ),
    )
