"""Parquet tables with exactly-once micro-batch writes.

``foreachBatch`` may replay the latest batch after a failure. Each attempt writes to its own folder,
``<batch id>_<attempt>``, which is committed once Spark writes its ``_SUCCESS`` marker. Nothing is
overwritten, so readers never see a partial batch, even on object stores.
"""

import math
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from platterwatch import files

# Number of folders with similar batch counts to compact into one. The new name also includes its first batch ID.
COMPACTION_FAN_IN = 4

_BATCH_FOLDER_PATTERN = re.compile(
    r"(?P<last>-?[0-9]+)_[0-9a-f]+(?:_from_(?P<first>-?[0-9]+))?"
)


class _BatchFolder(NamedTuple):
    first: int
    last: int
    location: str


class BatchLog:
    """An append-only table holding the union of its batches, partitioned by ``month`` if it has that column.

    Older batches are compacted on write, so reading n batches scans about log(n) folders.
    Folders written by this instance are deleted once they have been obsolete for ``kept_for`` batches;
    other folders are never deleted.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, kept_for: int = 4
    ):
        self.spark = spark
        self.location = files.qualify_location(spark, location)
        self.schema = StructType.fromDDL(schema)
        self._kept_for = kept_for
        self._complete: set[str] = set()
        self._written: list[str] = []

    def is_applied(self, batch_id: int) -> bool:
        """Return whether a batch has already been applied. Assumes batch IDs increase monotonically."""
        return any(folder.last >= batch_id for folder in self._in_use())

    def is_empty(self, before: float = math.inf) -> bool:
        return not self._in_use(before)

    def write(self, batch_id: int, rows: DataFrame) -> str | None:
        """Write a batch idempotently. Return the new folder's location, or None if it was already applied."""
        if self.is_applied(batch_id):
            return None
        location = self._write(rows, batch_id)
        self._merge(self._in_use(before=batch_id))
        self._remove_own(before=batch_id + 1 - self._kept_for)
        return location

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch. ``batch_id`` should be the latest, since older batches may have been compacted."""
        [folder] = (
            folder
            for folder in self._in_use()
            if folder.first == folder.last == batch_id
        )
        return self._scan([folder])

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or pass the latest batch ID as ``before`` to read the previous snapshot."""
        return self._condensed(self._scan(self._in_use(before)))

    def retired_locations(self) -> list[str]:
        """List obsolete folders, not needed even to replay the latest batch. Delete them once no reader uses them."""
        return self._replaced(
            before=max((folder.last for folder in self._in_use()), default=-math.inf)
        )

    def _condensed(self, rows: DataFrame) -> DataFrame:
        return rows

    def _merge(self, folders: list[_BatchFolder]) -> None:
        """Compact the trailing folders, starting at the oldest that holds at most 1/COMPACTION_FAN_IN of their batches."""
        for start, oldest in enumerate(folders[: 1 - COMPACTION_FAN_IN]):
            if (
                COMPACTION_FAN_IN * (oldest.last - oldest.first + 1)
                <= folders[-1].last - oldest.first + 1
            ):
                self._write(
                    self._condensed(self._scan(folders[start:])),
                    folders[-1].last,
                    f"_from_{oldest.first}",
                )
                return

    def _write(self, rows: DataFrame, batch_id: int, suffix: str = "") -> str:
        location = f"{self.location}/{batch_id}_{uuid.uuid4().hex[:12]}{suffix}"
        rows = rows.to(self.schema)
        partition_cols = {"month"}.intersection(self.schema.names)
        writer = (
            rows.hint("rebalance", *partition_cols) if partition_cols else rows
        ).write.partitionBy(*partition_cols)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            location
        )
        self._written.append(location)
        return location

    def _remove_own(self, before: int) -> None:
        for location in set(self._written).intersection(self._replaced(before)):
            self._written.remove(location)
            filesystem, path = files.resolve_filesystem(location)
            filesystem.delete_dir(path)

    def _replaced(self, before: float) -> list[str]:
        active_folders = self._in_use(before)
        return [
            folder.location
            for folder in self._listed()
            if folder.last < before and folder not in active_folders
        ]

    def _listed(self) -> list[_BatchFolder]:
        matches = filter(
            None,
            (
                _BATCH_FOLDER_PATTERN.fullmatch(entry.base_name)
                for entry in files.children(self.location)
            ),
        )
        return [
            _BatchFolder(
                int(match["first"] or match["last"]),
                int(match["last"]),
                f"{self.location}/{match[0]}",
            )
            for match in matches
        ]

    def _in_use(
        self, before: float = math.inf, limit: float = math.inf
    ) -> list[_BatchFolder]:
        """Return the fewest committed folders that cover each batch ID below ``before`` exactly once, oldest first."""
        active_folders = []
        for folder in sorted(self._listed(), key=lambda folder: (-folder.last, folder)):
            if (
                folder.last < before
                and len(active_folders) < limit
                and self._is_complete(folder.location)
            ):
                active_folders.insert(0, folder)
                before = folder.first
        return active_folders

    def _is_complete(self, location: str) -> bool:
        if location not in self._complete and files.exists(f"{location}/_SUCCESS"):
            self._complete.add(location)
        return location in self._complete

    def _scan(self, folders: list[_BatchFolder]) -> DataFrame:
        if not folders:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        dfs = (
            self.spark.read.schema(self.schema).parquet(
                files.escape_glob(folder.location)
            )
            for folder in folders
        )
        return reduce(DataFrame.unionByName, dfs)


class VersionedTable(BatchLog):
    """A small table where each batch writes a full snapshot that supersedes the previous one."""

    def _in_use(self, before: float = math.inf, limit: float = 1) -> list[_BatchFolder]:
        return super()._in_use(before, limit)


class KeyedTable(BatchLog):
    """A merge-on-read table with one row per key, where each batch upserts only the changed rows."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: Sequence[str]
    ):
        super().__init__(spark, location, f"{schema}, batch_id bigint")
        self._key = list(key)

    def write(self, batch_id: int, rows: DataFrame) -> str | None:
        return super().write(batch_id, rows.withColumn("batch_id", lit(batch_id)))

    def rows_for(self, changes_df: DataFrame, before: int) -> DataFrame:
        """Return the latest row written before batch ``before`` for each key in ``changes_df``."""
        stored_df = self._scan(self._in_use(before))
        return self._condensed(
            stored_df.join(
                changes_df.select(*self._key).distinct(), self._key, "left_semi"
            )
        )

    def _condensed(self, rows: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc("batch_id"))
        )
        return (
            rows.withColumn("recency", recency_rank)
            .filter("recency = 1")
            .drop("recency")
        )


def upsert_totals(
    totals_df: DataFrame, deltas_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add deltas to per-group totals, updating existing groups and inserting new ones."""
    sum_aggs = (
        F.sum(name).alias(name) for name in deltas_df.columns if name not in group_cols
    )
    return (
        totals_df.select(*deltas_df.columns)
        .union(deltas_df)
        .groupBy(*group_cols)
        .agg(*sum_aggs)
    )
