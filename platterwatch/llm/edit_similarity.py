"""Column expressions that check whether two word sequences are within an edit distance threshold."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    call_function,
    coalesce,
    decode,
    encode,
    floor,
    get,
    greatest,
    instr,
    least,
    levenshtein,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    unhex,
    when,
    zip_with,
)

# Spark's levenshtein is quadratic even with a threshold, so longer sequences are first compared in chunks.
PART_WORDS = 1000
_ANCHOR_WORDS = 6


def spelling(words: Column) -> Column:
    """Encode each 32-bit word hash as one of 2**20 characters, so that string edit distance counts words."""
    code_points = transform(
        words, lambda word: lpad(F.hex(shiftrightunsigned(word, 12) + 0x10000), 8, "0")
    )
    return decode(unhex(array_join(code_points, "")), "UTF-32")


def allowed_edits(
    text_length: Column, other_length: Column, threshold: float
) -> Column:
    return floor(greatest(text_length, other_length) * (1 - threshold) + 1e-9).cast(
        "int"
    )


def is_edit_similar(text: Column, other: Column, threshold: float) -> Column:
    """Check whether two non-empty strings encoded by ``spelling`` meet an edit similarity threshold.

    The result is exact. For long inputs, a cheap lower or upper bound nearly always decides it.
    """
    max_edits = allowed_edits(F.length(text), F.length(other), threshold)

    def is_within(edits: Column) -> Column:
        return call_function("levenshtein", text, other, edits) >= 0

    return (
        when(
            F.length(text) <= PART_WORDS,
            is_within(least(max_edits, lit(8)))
            | (max_edits > 8) & is_within(max_edits),
        )
        .when(_distance_lower_bound(text, other) > max_edits, False)
        .otherwise(
            (_distance_upper_bound(text, other) <= max_edits) | is_within(max_edits)
        )
    )


def _distance_lower_bound(text: Column, other: Column) -> Column:
    """Compute a lower bound on the edit distance, given that one edit changes at most four word 4-grams."""
    text_ngrams, other_ngrams = (
        regexp_extract_all(col, lit("(?=(.{4})).")) for col in (text, other)
    )
    return size(array_except(text_ngrams, other_ngrams)) / 4


def _distance_upper_bound(text: Column, other: Column) -> Column:
    """Compute an upper bound on the edit distance by summing over chunks, splitting ``other`` at matching anchors."""

    def sum_chunk_distances(text_utf32: Column, other_utf32: Column) -> Column:
        def find_anchor(start: Column) -> Column:
            anchor = _utf32_substring(text_utf32, start, _ANCHOR_WORDS)
            is_aligned = (start == 1) | (
                _utf32_substring(other_utf32, start, _ANCHOR_WORDS) == anchor
            )
            return when(is_aligned, start).otherwise(instr(other, anchor))

        def chunk_distance(span: Column, index: Column) -> Column:
            chunks = _utf32_substring(
                text_utf32, index * PART_WORDS + 1, PART_WORDS
            ), _utf32_substring(other_utf32, span[0], span[1] - span[0])
            return when(chunks[0] == chunks[1], 0).otherwise(levenshtein(*chunks))

        starts = sequence(lit(1), F.length(text), lit(PART_WORDS))
        cuts = zip_with(
            transform(starts, find_anchor),
            starts,
            lambda cut, start: when(cut > 0, cut).otherwise(start),
        )
        spans = _bind_once(_cuts_to_spans, sort_array(cuts), F.length(other) + 1)
        return aggregate(
            transform(spans, chunk_distance), lit(0), lambda acc, x: acc + x
        )

    return _bind_once(
        sum_chunk_distances, encode(text, "UTF-32"), encode(other, "UTF-32")
    )


def _utf32_substring(encoded: Column, start: Column, length: Column | int) -> Column:
    """Extract a substring from UTF-32 bytes, which unlike UTF-8 can be indexed without a scan."""
    return decode(encoded.substr(4 * start - 3, lit(4 * length)), "UTF-32")


def _cuts_to_spans(cuts: Column, end: Column) -> Column:
    return transform(
        cuts, lambda cut, index: array(cut, coalesce(get(cuts, index + 1), end))
    )


def _bind_once(
    func: Callable[[Column, Column], Column], value: Column, other: Column
) -> Column:
    """Apply a function to two expressions, evaluating each only once however often it is referenced."""
    return zip_with(array(value), array(other), func)[0]
