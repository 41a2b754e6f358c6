"""Checkpoints and staging tables in the cluster's shared directory.

Jobs truncate their lineage by writing to the directory set in ``spark.checkpoint.dir``, so losing
an executor only requires rerunning its active tasks.
"""

import atexit
import logging
import shutil
import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from platterwatch import files

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="platterwatch-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return files.qualify_location(spark, checkpoint_dir)


def new_output_location(spark: SparkSession, label: str) -> str:
    """Return a unique location in the shared directory for persistent output."""
    location = _unique_location(spark, label)
    log.info("Location of %s: %s", label, location)
    return location


def _unique_location(spark: SparkSession, label: str) -> str:
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving its partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count the rows that match a SQL condition in the same pass."""
    checkpointed_df, metrics = checkpoint_and_measure(
        rows, matching=expr(f"count_if({condition})")
    )
    return checkpointed_df, metrics["matching"]


def spread(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, so expensive work on an input with few files uses every core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism)
    )


class Workspace:
    """A unique directory for one job's staging tables.

    When used as a context manager, the directory is deleted on exit. Otherwise it is retained so
    that DataFrames returned to the caller remain readable.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._folder = _unique_location(spark, label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if files.exists(self._folder):
            filesystem, path = files.resolve_filesystem(self._folder)
            filesystem.delete_dir(path)

    def stage(self, rows: DataFrame, label: str) -> DataFrame:
        """Write a DataFrame to Parquet and read it back. Unlike a checkpoint, this allows column pruning."""
        location = f"{self._folder}/{label}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(location)
        return self.spark.read.schema(rows.schema).parquet(files.escape_glob(location))

    def stage_and_measure(
        self, rows: DataFrame, label: str, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage a DataFrame and collect aggregate metrics in the same pass."""
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        return (
            self.stage(rows.observe(observation, *metric_exprs), label),
            observation.get,
        )
