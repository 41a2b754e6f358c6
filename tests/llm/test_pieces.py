import os
from array import array

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from platterwatch.llm.pieces import (
    DEFAULT_MODEL,
    FALLBACK_PENALTY,
    Vocabulary,
    tokenize,
)
from tests.llm.support import documents, edge_case_rows, random_text

TEXTS = [
    "Hello world",
    "  two  spaces \n\ttab ",
    " " * 40,
    "a▁b <s> </s> <unk> <0x41>",
    "ﬁ 日本語 \U0001fae0 \N{REPLACEMENT CHARACTER}",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def test_token_ids_match_sentencepiece(rng, sample_data, vocabulary, model):
    pieces = list(vocabulary.pieces)

    def random_fragment():
        return rng.choice(
            [
                rng.choice(pieces),
                rng.choice(pieces[:500]),
                rng.choice(" =-\n\0\U0001fae0") * rng.randrange(40),
            ]
        )

    texts = [
        "".join(random_fragment() for _ in range(rng.randrange(12)))
        for _ in range(5000)
    ]
    texts += (
        pq.read_table(sample_data / "sf0.01" / "documents.parquet")["text"]
        .drop_null()
        .to_pylist()
    )
    assert vocabulary.encoder()(pa.array(texts)).to_pylist() == model.encode(texts)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab ", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.text("ab c", max_size=9),
)
def test_unigram_segmentation_matches_best_brute_force_score(scores, text):
    fallback_score = min(scores.values()) - FALLBACK_PENALTY

    def best_score(suffix):
        candidates = (
            score + best_score(suffix[len(piece) :])
            for piece, score in scores.items()
            if suffix.startswith(piece)
        )
        return (
            max([fallback_score + best_score(suffix[1:]), *candidates]) if suffix else 0
        )

    pieces = {
        piece: (256 + i, score) for i, (piece, score) in enumerate(scores.items())
    }
    pieces_by_id = {
        token_id: (piece, score) for piece, (token_id, score) in pieces.items()
    }
    token_ids = array("i", Vocabulary(pieces, list(range(256)), []).segmenter()(text))
    path = [
        pieces_by_id.get(token_id, (chr(token_id), fallback_score))
        for token_id in token_ids
    ]
    assert "".join(piece for piece, _ in path) == text and sum(
        score for _, score in path
    ) == best_score(text)


def test_tokenize_round_trips_and_decodes_with_sentencepiece(
    spark, rng, vocabulary, model
):
    rows = [
        *enumerate([*TEXTS, *(random_text(rng, 30) for _ in range(600))]),
        *edge_case_rows(),
    ]
    encoded = tokenize(documents(spark, *rows), vocabulary).collect()
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded)
    assert sorted(model.decode(row.token_ids) for row in encoded) == sorted(
        text or "" for _, text in rows
    )
    segment = vocabulary.segmenter()
    single_pass_ids = [
        array("i", segment(f" {text}" if text else "")).tolist() for _, text in rows
    ]
    assert sorted(row.token_ids for row in encoded) == sorted(single_pass_ids)


def test_pieces_may_span_words():
    multiword_vocab = Vocabulary(
        {" a b": (256, -1.0), " a": (257, -1.0), " b": (258, -1.0)},
        list(range(256)),
        [],
    )
    assert multiword_vocab.encoder()(pa.array(["a b b"])).to_pylist() == [[256, 258]]


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.pieces[" a"][0]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    ids_df = spark.createDataFrame(
        [
            (None,),
            ([],),
            ([1, word_id, None, -5, 10**6, word_id, 2],),
            ([lead_byte_id],),
        ],
        "ids array<int>",
    )
    assert [row[0] for row in ids_df.select(vocabulary.decode("ids")).collect()] == [
        "",
        "",
        "a a",
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert tokenize(documents(spark), vocabulary).collect() == []
