"""Corpus preprocessing pipeline: toxicity filtering, line and document deduplication, decontamination, tokenization.

Each stage takes a session, the output of the previous stage, and a data directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, whatever their names.
Every stage handles null, empty and very long texts as well as null ids, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from platterwatch.llm.contamination import decontaminate
from platterwatch.llm.lines import dedup_lines
from platterwatch.llm.near_duplicates import drop_near_duplicates
from platterwatch.llm.pieces import Vocabulary, tokenize
from platterwatch.llm.queries import read_table
from platterwatch.llm.tables import stage
from platterwatch.llm.toxicity import drop_toxic
from platterwatch.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``. Duplicate rows are kept or dropped together."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents that become empty, and recompute ``n_chars``.

    The first occurrence by ascending id is kept. Duplicate rows count as one document and are left to the next stage.
    """
    deduped_df = dedup_lines(docs, drop_emptied=True)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Duplicate rows are kept or dropped together."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text)."""
    return tokenize(docs, Vocabulary.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_test_items),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet to the shared directory."""
    workspace = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(workspace, stage_fn(spark, docs, sf_dir), name).rows
    return docs
