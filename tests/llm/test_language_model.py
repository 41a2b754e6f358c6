import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platterwatch.llm import ngram_counts, queries
from platterwatch.llm.language_model import score_texts
from tests.llm.support import documents, edge_case_rows, reference_tokenize, words
from tests.support import assert_same_rows


def ngram_events(text):
    """Return each token's unigram, bigram and trigram as (context, token) pairs. None pads the start and 0 ends it."""
    tokens = [None, None, *reference_tokenize(text), 0]
    return [
        [(tuple(tokens[i - n : i]), tokens[i]) for n in range(3)]
        for i in range(2, len(tokens))
    ]


def count(texts):
    ngrams = [
        ngram for text in texts for event in ngram_events(text) for ngram in event
    ]
    return Counter(ngrams), Counter(context for context, _ in ngrams)


def reference_estimates(event, ngram_freqs, context_freqs, vocab_size):
    """Return a token's interpolation bucket and its uniform, unigram, bigram and trigram probabilities."""
    depth = sum(context_freqs[context] > 0 for context, _ in event)
    bucket = depth, context_freqs[event[depth - 1][0]].bit_length() if depth > 1 else 0
    return bucket, np.array(
        [
            1 / (vocab_size + 1),
            *(ngram_freqs[ngram] / (context_freqs[ngram[0]] or 1) for ngram in event),
        ]
    )


def generate_markov_texts(rng, num_texts):
    common, rare = words(rng, 12), words(rng, 3000)
    for _ in range(num_texts):
        tokens = [common[0]]
        for _ in range(rng.randrange(60)):
            tokens.append(
                rng.choice(
                    [
                        common[len(tokens[-1])],
                        common[0],
                        rng.choice(common),
                        rng.choice(rare),
                    ]
                )
            )
        yield " ".join(tokens).title()


def test_scores_match_in_memory_reference(spark, rng, monkeypatch):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 2000)
    rows = [*enumerate(generate_markov_texts(rng, 150)), *edge_case_rows()]
    scored = score_texts(documents(spark, *rows), training=col("doc_id") % 4 != 0)
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 4]
    ngram_freqs, context_freqs = count(train_texts)
    vocab_size = sum(not context for context, _ in ngram_freqs)
    assert scored.totals == (len(train_texts), context_freqs[()], vocab_size)

    def expected_row(doc_id, text):
        unigram_freqs = [ngram_freqs[event[0]] for event in ngram_events(text)]
        estimates = (
            reference_estimates(event, ngram_freqs, context_freqs, vocab_size)
            for event in ngram_events(text)
        )
        base_score = sum(
            math.log10((freq + 1) / (context_freqs[()] + vocab_size + 1))
            for freq in unigram_freqs
        )
        score = sum(
            math.log10(scored.weights[bucket] @ probs) for bucket, probs in estimates
        )
        return (
            doc_id,
            bool(doc_id and doc_id % 4),
            len(unigram_freqs),
            np.count_nonzero(unigram_freqs),
            base_score,
            score,
        )

    assert_same_rows(scored.rows, [expected_row(*row) for row in rows])


def test_weights_sum_to_one_and_maximize_leave_one_out_likelihood(spark, rng):
    texts = list(generate_markov_texts(rng, 120))
    scored = score_texts(documents(spark, *texts), training=lit(True))
    assert scored.weights.sum(axis=-1) == pytest.approx(1)
    assert all(not scored.weights[depth, :, depth + 1 :].any() for depth in range(4))
    (ngram_freqs, context_freqs), held_out = count(texts), defaultdict(list)
    for text in texts:
        doc_ngram_freqs, doc_context_freqs = count([text])
        leave_one_out = (
            ngram_freqs - doc_ngram_freqs,
            context_freqs - doc_context_freqs,
            scored.totals.vocabulary,
        )
        for bucket, probs in (
            reference_estimates(event, *leave_one_out) for event in ngram_events(text)
        ):
            held_out[bucket].append(probs)
    large_buckets = {
        bucket: np.array(probs)
        for bucket, probs in held_out.items()
        if len(probs) > 200
    }
    assert len(large_buckets) > 3
    for bucket, probs in large_buckets.items():
        responsibilities = (
            probs * scored.weights[bucket] / (probs @ scored.weights[bucket])[:, None]
        )
        assert responsibilities.mean(axis=0) == pytest.approx(
            scored.weights[bucket], abs=0.005
        )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = score_texts(documents(spark, "a b", None), training=lit(False))
    assert_same_rows(
        untrained.rows, [(0, False, 3, 0, 0.0, 0.0), (1, False, 1, 0, 0.0, 0.0)]
    )
    assert score_texts(documents(spark), training=lit(True)).rows.collect() == []


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_data):
    scores_df = queries.language_model_scores(spark, sample_data / "sf0.01")
    base_score, score = (
        scores_df.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert base_score * 0.9 < score < 0
    assert (
        scores_df.filter("NOT held_out")
        .agg(F.sum("n_tokens") == F.max("train_tokens"))
        .first()[0]
    )
