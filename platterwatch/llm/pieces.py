"""Encode and decode text with a SentencePiece vocabulary.

An Aho-Corasick automaton built from the pieces scans each text once. At every position its output links yield
the pieces that end there, and each one relaxes that position's best score, giving the Viterbi path in one pass.

This is sufficient for a unigram model. A BPE model's scores are only merge ranks, so a piece relaxes a position
only if the merge rules allow it to follow the previous piece; the path then matches the model's own segmentation.
Texts are not normalised, and a literal U+2581 is encoded with byte fallback, whereas SentencePiece would treat
it as a space.
"""

import math
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size

from platterwatch.llm.documents import select_texts
from platterwatch.llm.merges import make_adjacency_check
from platterwatch.llm.words import (
    slice_batches,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from platterwatch.workspace import spread

DEFAULT_MODEL = "piece_bpe_32k.model"
# Score penalty for encoding a character with byte fallback, relative to the lowest-scoring piece.
FALLBACK_PENALTY = 10.0
WORD_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary: id and score by piece text, the 256 byte token ids, and each id's surface form."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    surfaces: list[bytes]
    follows_merges: bool = False

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model with byte fallback. Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                f"{path} has no pieces for single bytes, so it cannot encode every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        texts = [piece.replace("▁", " ") for piece in model.id_to_piece(ids)]
        scores = model.get_score(ids)
        surface_by_id = dict(zip(ids, map(str.encode, texts))) | {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        surfaces = [surface_by_id.get(piece_id, b"") for piece_id in range(len(model))]
        scores_are_ranks = all(score.is_integer() for score in scores)
        return cls(
            dict(zip(texts, zip(ids, scores))),
            byte_ids,
            surfaces,
            follows_merges=scores_are_ranks,
        )

    def encoder(self) -> Callable[[pa.StringArray], pa.ListArray]:
        """Return a function that encodes texts as token ids.

        Two bytes that are never adjacent within a piece always mark a token boundary. Texts are split at these
        boundaries into **words**, whose segmentation is independent of context and is kept in an LRU cache.
        """
        joined = np.zeros((256, 256), bool)
        # Never split before a UTF-8 continuation byte.
        joined[:, 0x80:0xC0] = True
        for piece in self.pieces:
            for byte_pair in pairwise(piece.encode()):
                joined[byte_pair] = True
        return partial(_encode, lru_cache(WORD_CACHE_SIZE)(self.segmenter()), joined)

    def decoder(self) -> Callable[[pa.ListArray], pa.StringArray]:
        return partial(_decode, pa.array([*self.surfaces, b""], pa.binary()))

    def decode(self, ids: str | Column) -> Column:
        """Decode token ids to text. Null, control and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        decode = self.decoder()

        @arrow_udf("string")
        def piece_text(lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [decode(lists.slice(start, 256)) for start in range(0, len(lists), 256)]
            )

        return piece_text(ids)

    def segmenter(self) -> Callable[[str], bytes]:
        """Return a function that maps a string to the packed 32-bit token ids of its Viterbi path.

        Ties are broken in favour of the longer final piece.
        """
        scores = {piece: score for piece, (_, score) in self.pieces.items()}
        automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            automaton.add_word(piece, (piece, -1 - len(piece), score))
        automaton.make_automaton()
        fallback_score = min(scores.values()) - FALLBACK_PENALTY
        can_follow = (
            make_adjacency_check(scores) if self.follows_merges else lambda *_: True
        )

        def segment(text: str) -> bytes:
            # Track the best score and last piece of each prefix; an empty piece denotes byte fallback.
            best_scores = [0.0]
            last_pieces = [""]
            position = -1
            for match_end, (piece, start_offset, score) in automaton.iter(text):
                while position < match_end:
                    position += 1
                    best_scores.append(
                        -math.inf
                        if text[position] in scores
                        else best_scores[-1] + fallback_score
                    )
                    last_pieces.append("")
                if (path_score := best_scores[start_offset] + score) > best_scores[
                    -1
                ] and can_follow(last_pieces[start_offset], piece):
                    best_scores[-1], last_pieces[-1] = path_score, piece
            last_pieces += [""] * (len(text) - 1 - position)
            ids, end = array("i"), len(text)
            while end:
                if piece := last_pieces[end]:
                    ids.append(self.pieces[piece][0])
                else:
                    ids.extend(
                        self.byte_ids[byte] for byte in reversed(text[end - 1].encode())
                    )
                end -= len(piece) or 1
            ids.reverse()
            return ids.tobytes()

        return segment


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true when the ids decode back to the text. Texts are prefixed with a space and never
    truncated. Null and empty texts have no tokens and decode to the empty string. Out-of-vocabulary characters
    use byte fallback, and special token names are treated as ordinary text. Null ids and duplicate rows pass
    through, other columns are ignored, and empty input produces an empty result.
    """

    def encode_and_check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        decode = vocabulary.decoder()
        for batch in slice_batches(batches, size=2 << 20):
            ids = encode(batch["text"])
            round_trip = pc.equal(decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, "round_trip": round_trip}
            )

    encoded_df = spread(select_texts(docs)).mapInArrow(
        encode_and_check, "doc_id long, token_ids array<int>, round_trip boolean"
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        "round_trip",
    )


def _encode(
    segment: Callable[[str], bytes], joined: np.ndarray, texts: pa.StringArray
) -> pa.ListArray:
    prefixed_texts = pc.binary_join_element_wise(
        pc.if_else(pc.equal(texts, ""), "", " "), texts.cast(pa.string()), ""
    )
    text_offsets = lengths_to_offsets(pc.binary_length(prefixed_texts).to_numpy())
    data = np.frombuffer(prefixed_texts.buffers()[2], np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~joined.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    indexed_words = words.dictionary_encode()
    segmentations = list(
        map(segment, indexed_words.dictionary.to_numpy(zero_copy_only=False))
    )
    token_counts = (
        np.fromiter(map(len, segmentations), np.int64, len(segmentations)) // 4
    )
    word_ids = indexed_words.indices.to_numpy()
    ids = np.frombuffer(b"".join(segmentations), np.int32)[
        concat_ranges(
            lengths_to_offsets(token_counts)[word_ids], token_counts[word_ids]
        )
    ]
    return to_list_array(
        ids,
        np.diff(
            lengths_to_offsets(token_counts[word_ids])[
                np.searchsorted(word_offsets, text_offsets)
            ]
        ),
    )


def _decode(surfaces: pa.BinaryArray, lists: pa.ListArray) -> pa.StringArray:
    ids = lists.flatten().fill_null(-1).to_numpy()
    token_bytes = surfaces.take(
        np.where((ids < 0) | (ids >= len(surfaces)), len(surfaces) - 1, ids)
    )
    joined = pc.binary_join(
        to_list_array(token_bytes, lists.value_lengths().fill_null(0).to_numpy()), b""
    )
    return pa.array(
        [
            data.decode(errors="replace").removeprefix(" ")
            for data in joined.to_pylist()
        ],
        pa.string(),
    )
