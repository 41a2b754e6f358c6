"""Helpers for generating synthetic text and document DataFrames."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu ra se ti vo wa dé fü go hi ja".split()
# Names that collide with the operators' internal columns, plus two that require quoting.
COLLIDING_COLUMN_NAMES = "node root text_key line line_nos score label first stays copies item_id coverage n_items a.b c`d".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(rng, num_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def reference_tokenize(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


def documents(spark: SparkSession, *rows: str | None | tuple) -> DataFrame:
    """Build a DataFrame from (id, text) pairs or texts numbered from 0, adding columns with colliding names."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = spark.createDataFrame(pairs, "doc_id long, text string")
    return df.select(
        "*", *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, single-token and very long texts, null and duplicate IDs, and a duplicate row."""
    rng = random.Random(99)
    duplicate_row = (907, random_text(rng, 30))
    texts = [
        None,
        "",
        " \t\r\n",
        "x" * 50_000,
        random_text(rng, 60_000),
        "\0 \U0001f600 İẞ",
    ]
    return [
        *enumerate(texts, start=900),
        (None, random_text(rng, 20)),
        (None, None),
        duplicate_row,
        duplicate_row,
        (907, random_text(rng, 9)),
    ]
