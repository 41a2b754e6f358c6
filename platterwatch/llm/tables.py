"""Staging tables in the shared folder, measured on write so that join strategies can be chosen by size."""

import math
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from platterwatch.operators.joins import size_aggregates
from platterwatch.session import setting
from platterwatch.workspace import Workspace

MAX_BROADCAST_BYTES = 32 << 20
SMALL_BROADCAST_BYTES = 2 << 20

_STAGING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # A step's shuffle files are unused once its table is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker holds several copies of its batch, and a task may have two workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@dataclass(frozen=True)
class StagedTable:
    """A materialised DataFrame with its row count, in-memory size in bytes, and other metrics collected on write."""

    rows: DataFrame
    count: int
    size: int
    measures: Mapping[str, Any]
    may_broadcast: bool = True

    def sparing_driver(self) -> Self:
        """Return a copy broadcast only up to ``SMALL_BROADCAST_BYTES``, for joins whose other side is cheap to shuffle.

        This saves driver memory: the driver rebuilds a broadcast for every step and keeps them all until
        garbage collection.
        """
        return replace(self, may_broadcast=self.size <= SMALL_BROADCAST_BYTES)

    def lookup(self, *columns: str | Column) -> DataFrame:
        """Return the table, or the selected columns, with a join hint for use as the right side of a join.

        The table is broadcast if allowed and no larger than ``MAX_BROADCAST_BYTES``. Otherwise a sort-merge join
        shuffles both sides, which lets adaptive execution split a skewed key on the left side across many tasks.
        """
        right_df = self.rows.select(*columns) if columns else self.rows
        return right_df.hint(
            "broadcast"
            if self.may_broadcast and self.size <= MAX_BROADCAST_BYTES
            else "merge"
        )


def stage(
    workspace: Workspace, rows: DataFrame, label: str, **measures: Column
) -> StagedTable:
    """Write rows to the shared folder, so that their lineage is truncated and they survive executor loss."""
    with ExitStack() as stack:
        for key, value in _STAGING_CONF.items():
            stack.enter_context(setting(rows.sparkSession, key, value))
        staged_df, metrics = workspace.stage_and_measure(
            rows, label, **size_aggregates(rows), **measures
        )
    return StagedTable(staged_df, metrics["rows"], metrics["bytes"], metrics)


def compute_task_count(spark: SparkSession, amount: float, per_task: float) -> int:
    """Return the number of tasks needed to keep every core busy with at most ``per_task`` of the work per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(amount / per_task))
