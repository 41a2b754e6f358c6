"""Base class for streaming jobs with an input folder, a checkpoint and a persisted result."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from platterwatch import files
from platterwatch.sinks.batches import BatchLog
from platterwatch.sources.tables import FEED_SCHEMA
from platterwatch.streaming.ledger import Changelog

MAX_BATCH_BYTES = 1 << 38


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and its tables in one folder.

    A new instance on the same folder resumes from the checkpoint. ``process`` must be idempotent,
    because a batch is replayed if the job crashes before Spark commits it.
    """

    input_schema: str | StructType = FEED_SCHEMA
    # Spark splits a backlog by file, in no useful order. Order-sensitive jobs read it as one batch and split it themselves.
    needs_order = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_location(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``process``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job on any stream that has the input columns. ``trigger`` is forwarded to Spark."""
        writer = self.prepare(stream).writeStream.foreachBatch(self.process)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> None:
        """Process the Parquet files that have arrived in ``input_dir`` since the last run, then stop.

        The batch size does not affect the result.
        """
        if files.escape_glob(input_dir) != str(input_dir):
            # With a glob path, Spark's file source would read each file once for every file in its batch.
            raise ValueError(
                f"An inbox's path may hold no brackets, braces or wildcards: {input_dir}"
            )
        rate_limits = (
            {} if self.needs_order else {"maxBytesPerTrigger": max_batch_bytes}
        )
        stream = (
            self.spark.readStream.schema(self.input_schema)
            .options(**rate_limits)
            .parquet(input_dir)
        )
        self.start(stream, availableNow=True).awaitTermination()

    def retired_locations(self) -> list[str]:
        """Return the superseded folders of the job's tables. Delete them once no reader needs them."""
        tables = (
            value
            for value in vars(self).values()
            if isinstance(value, BatchLog | Changelog)
        )
        return [location for table in tables for location in table.retired_locations()]
