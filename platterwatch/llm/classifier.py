"""Shared text classifier utilities: joining labels, drawing a bounded sample, and scoring a corpus."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, xxhash64

from platterwatch.llm.documents import select_texts, sanitize_text
from platterwatch.llm.subwords import (
    FeatureBags,
    BagSoftmax,
    SgdConfig,
    predict_probability,
    train,
)
from platterwatch.llm.tables import StagedTable, stage
from platterwatch.llm.words import slice_batches
from platterwatch.workspace import Workspace, spread

SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its feature extractor. Its size is independent of the corpus size."""

    bags_of: Callable[[pa.StringArray], FeatureBags]
    model: BagSoftmax

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` for every row.

        The score depends only on the text, which is never truncated. Null text is treated as empty. Null ids and
        duplicate rows pass through, other columns are ignored, and empty input gives an empty result. A score equal
        to the threshold predicts 1.
        """
        scored_df = spread(select_texts(docs)).select(
            "doc_id", self._scorer()("text").alias("score")
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def below(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at or below the threshold, preserving all columns."""
        return spread(docs).filter(self._scorer()(sanitize_text()) <= threshold)

    def _scorer(self) -> Callable:
        featurize = self.bags_of
        log_odds = self.model.log_odds()

        @arrow_udf("double")
        def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                slices = slice_batches(
                    [pa.record_batch({"text": texts})], size=SLICE_BYTES
                )
                yield pa.array(
                    np.concatenate(
                        [
                            predict_probability(featurize(batch["text"]), log_odds)
                            for batch in slices
                        ]
                    )
                )

        return score_udf


def build_labelled_texts(
    workspace: Workspace, docs: DataFrame, labels_df: DataFrame, label_col: str
) -> StagedTable:
    """Return the distinct (``text``, ``label``) pairs, with their size in ``bytes`` and a sampling hash ``draw``.

    Labels other than 0 and 1, and labels with null ids, are ignored. An id with both labels gets label 1.
    """
    valid_labels_df = labels_df.select(
        "doc_id", col(label_col).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    labels_by_id = stage(
        workspace,
        valid_labels_df.groupBy("doc_id").agg(F.max("label").alias("label")),
        "labels",
    )
    examples_df = (
        select_texts(docs)
        .join(labels_by_id.lookup(), "doc_id")
        .select("text", "label")
        .distinct()
    )
    enriched_df = examples_df.withColumns(
        {"bytes": octet_length("text"), "draw": xxhash64("text", "label")}
    )
    return stage(workspace, enriched_df, "examples")


def fit(
    examples_df: DataFrame,
    featurize: Callable[[pa.StringArray], FeatureBags],
    feature_count: int,
    max_rows: int,
    max_bytes: int,
    sgd_config: SgdConfig,
) -> Classifier:
    """Train on a sample of ``build_labelled_texts`` output, capped at ``max_rows`` whole texts and ``max_bytes``.

    Sampling is deterministic and independent of row order and partitioning. Texts larger than
    a quarter of ``max_bytes`` are excluded.
    """
    eligible_df = examples_df.filter(col("bytes") <= max_bytes // 4)
    candidates = (
        eligible_df.select("draw", "bytes").orderBy("draw").limit(max_rows).toArrow()
    )
    sample_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes
    ]
    sample_df = eligible_df.filter(
        col("draw") <= int(sample_hashes[-1]) if len(sample_hashes) else lit(False)
    )
    model = train(
        _build_minibatches(sample_df, featurize, sgd_config.batch_rows),
        feature_count,
        sgd_config,
    )
    _release_freed_memory()
    return Classifier(featurize, model)


def _build_minibatches(
    sample_df: DataFrame,
    featurize: Callable[[pa.StringArray], FeatureBags],
    batch_rows: int,
) -> list[tuple[FeatureBags, np.ndarray]]:
    sample = sample_df.toArrow().sort_by("draw").combine_chunks()
    return [
        (featurize(batch["text"]), batch["label"].to_numpy())
        for batch in filter(len, sample.to_batches(batch_rows))
    ]


def _release_freed_memory() -> None:
    """Return freed training memory to the OS. Arrow and glibc would otherwise retain it until the driver exits."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
