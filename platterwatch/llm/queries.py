"""Predefined jobs over the text tables stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from platterwatch.llm import warc
from platterwatch.llm.contamination import flag_contaminated
from platterwatch.llm.language_model import score_texts
from platterwatch.llm.lines import dedup_lines
from platterwatch.llm.near_duplicates import near_duplicates
from platterwatch.llm.pieces import Vocabulary, tokenize
from platterwatch.llm.quality import fit_quality
from platterwatch.llm.toxicity import fit_toxicity
from platterwatch.workspace import new_output_location


def get_sql_definition(job: Callable) -> str:
    """Return the equivalent DuckDB SQL for the ``near_duplicate_groups`` or ``archived_pages`` job."""
    return (resources.files(__package__) / "sql" / f"{job.__name__}.sql").read_text(
        encoding="utf-8"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` in a deterministic, even split. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out one fifth from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one third from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus, returning every document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", length("text").alias("chars_before")
    )
    chars_removed = (col("chars_before") - length("text")).cast("long")
    return dedup_lines(docs).select(
        "doc_id", "text", coalesce(chars_removed, lit(0)).alias("n_chars_removed")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity of at least 0.75 on five-word shingles; flag one per group to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on six sevenths of the documents, and compute every document's log-probability."""
    scored = score_texts(
        read_table(spark, data_dir, "documents"), training=~in_fold(2, 7)
    )
    return scored.rows.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(scored.totals.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, and report the match location."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode back to the original text."""
    return tokenize(read_table(spark, data_dir, "documents"), Vocabulary.load())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC with large payloads deduplicated, index the archives, and read the records back."""
    output_dir = new_output_location(spark, "web-archive")
    streams = warc.write_pages(
        read_table(spark, data_dir, "pages"), f"{output_dir}/streams"
    )
    return warc.read_records(
        warc.read_index(warc.normalise_archives(streams, f"{output_dir}/indexed"))
    ).select(
        col("fields")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("fields")["refers-to-page-id"].cast("long").alias("refers_to"),
    )
