"""Text quality classifier: a softmax over averaged embeddings of words, word bigrams and character n-grams.

Case and punctuation are preserved because all-caps text and symbol noise are strong signals of low quality.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platterwatch.llm.classifier import Classifier, fit, build_labelled_texts
from platterwatch.llm.subwords import FeatureBags, SgdConfig, hash_to_bucket, subwords
from platterwatch.llm.words import split_words
from platterwatch.workspace import Workspace

BUCKET_BITS = 19
# Reserved feature ids outside the hash buckets: end of text, and any bigram that repeats the same word.
_END, _REPEAT, _FEATURE_COUNT = range(1 << BUCKET_BITS, (1 << BUCKET_BITS) + 3)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 10_000,
    max_bytes: int = 8 << 20,
    descent: SgdConfig = SgdConfig(batch_rows=32, steps=400, rate=2.0, damping=1.0),
) -> Classifier:
    """Train a quality classifier on the documents listed in ``labels`` (``doc_id`` and a 0/1 column).

    Training samples whole texts, up to ``max_rows`` rows and ``max_bytes`` bytes, and needs about 25 times the
    sample size in memory. Duplicate texts count once, null labels and ids are ignored, and an id with
    conflicting labels gets label 1. If there are no labels, every text scores 0.5.
    """
    with Workspace(docs.sparkSession, "quality") as workspace:
        examples_df = build_labelled_texts(workspace, docs, labels, label).rows
        return fit(
            examples_df, _featurize, _FEATURE_COUNT, max_rows, max_bytes, descent
        )


def _featurize(texts: pa.StringArray) -> FeatureBags:
    """Build each text's feature bag from its words and their subwords, its word bigrams and an end-of-text marker."""
    words = split_words(texts)
    subword_terms, subword_buckets = subwords(words, BUCKET_BITS)
    word_rows = words.rows()
    bigram_rows, bigram_hashes = words.ngrams(words.hashes(), 2)
    is_repeat = (words.ids[1:] == words.ids[:-1])[word_rows[1:] == word_rows[:-1]]
    extra_features = np.concatenate(
        [
            np.where(is_repeat, _REPEAT, hash_to_bucket(bigram_hashes, BUCKET_BITS)),
            np.full(len(texts), _END),
        ]
    )
    extra_terms = len(words.vocabulary) + np.arange(len(extra_features))
    return FeatureBags(
        texts=np.concatenate([word_rows, bigram_rows, np.arange(len(texts))]),
        terms=np.concatenate([words.ids, extra_terms]),
        owners=np.concatenate([subword_terms, extra_terms], dtype=np.int32),
        features=np.concatenate([subword_buckets, extra_features], dtype=np.int32),
        weights=1.0,
    )
