"""Parquet store for the drive stats table, its load reports, run journal and views.

::

    <store>/generation-000001/drive_stats/month=202407/*.parquet
                              load_report/*.parquet
                              journal/*.json
                              pending/
            writers/

The store is append-only. A clean load writes a new generation, which becomes current only when its
journal is written, so a failed reload leaves the existing data intact. Rows and their load report are
staged in ``pending`` and moved into place once all writes succeed; if a run crashes during the move, the
next run completes it first. Concurrent writers are rejected.
"""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platterwatch import files
from platterwatch.operators.dedup import deduplicate_new_rows, deduplicate_keep_first
from platterwatch.schema import (
    COLUMNS,
    DRIVE_STATS,
    KEY,
    resolve_schema_version,
    subschema,
)
from platterwatch.sinks import catalog
from platterwatch.sinks.claims import StoreLock, sole_writer
from platterwatch.sinks.layout import repartition_for_write
from platterwatch.sources.sparse import read_by_width, read_packed, drop_empty_columns
from platterwatch.workspace import Workspace

REPORT_COUNTS = [
    "rows_read",
    "rows_incomplete",
    "rows_duplicate",
    "rows_inserted",
    "cells_uncastable",
]
_REPORT_SCHEMA = (
    "run_id string, schema_version int, started_at timestamp, finished_at timestamp, "
    "file_path string, member_no int, member_name string, location string, size_bytes bigint, "
    "modified_at timestamp_ntz, status string, reason string, "
    + ", ".join(f"{name} bigint" for name in REPORT_COUNTS)
)
_JOURNAL_SCHEMA = "event string, run_id string, at timestamp, schema_version int"
_SCHEMA_FILE = "all-columns.parquet"
_WHOLE = "_WHOLE"


@dataclass(frozen=True)
class Generation:
    """A directory containing one version of the drive stats table, its load reports and its journal."""

    spark: SparkSession
    location: str

    @property
    def table_location(self) -> str:
        return f"{self.location}/drive_stats"

    @property
    def report_location(self) -> str:
        return f"{self.location}/load_report"

    @property
    def journal_location(self) -> str:
        return f"{self.location}/journal"

    @property
    def pending_location(self) -> str:
        return f"{self.location}/pending"

    def create_table(self) -> None:
        """Initialize the table with an empty Parquet file that has all 521 columns.

        The file sorts first, so readers that infer the schema get the full schema.
        """
        buffer = pa.BufferOutputStream()
        pq.ParquetWriter(
            buffer, to_arrow_schema(DRIVE_STATS), store_schema=False
        ).close()
        files.write_bytes(
            f"{self.table_location}/month=0/{_SCHEMA_FILE}", buffer.getvalue()
        )

    def table(self, columns: Iterable[str] = COLUMNS) -> DataFrame:
        """Return a snapshot of the table, including the ``month`` partition column."""
        # Spark treats scans of the same directory as equal even if their file listings differ, and would
        # reuse stale results. A unique option value keeps each scan distinct.
        reader = self.spark.read.option("moment", uuid.uuid4().hex)
        return reader.schema(subschema(columns).add("month", "integer")).parquet(
            files.escape_glob(self.table_location)
        )

    def is_empty(self) -> bool:
        names = (entry.base_name for entry in files.children(self.table_location))
        partitions = (name for name in names if name.startswith("month="))
        entries = (
            entry
            for partition in partitions
            for entry in files.children(f"{self.table_location}/{partition}")
        )
        return not any(
            entry.extension == "parquet" and entry.base_name != _SCHEMA_FILE
            for entry in entries
        )

    def reports(self) -> DataFrame:
        if files.exists(self.report_location):
            return self.spark.read.schema(_REPORT_SCHEMA).parquet(
                files.escape_glob(self.report_location)
            )
        return self.spark.createDataFrame([], _REPORT_SCHEMA)

    def schema_version(self) -> int | None:
        """Return the latest journal entry's schema version, or None if the generation was never activated."""
        entries = self._read_entries(self._journal_files()[-1:])
        return entries[-1]["schema_version"] if entries else None

    def journal(self) -> list[dict]:
        return self._read_entries(self._journal_files())

    def note(self, *entries: dict) -> None:
        """Append entries to the journal atomically."""
        location = f"{self.journal_location}/{len(self._journal_files()) + 1:09d}.json"
        files.write_bytes(location, "\n".join(map(json.dumps, entries)).encode())

    def publish_pending(self) -> None:
        """Move files from each completed staging directory to the same relative paths in the generation."""
        staging_dirs = (
            f"{self.pending_location}/{entry.base_name}"
            for entry in files.children(self.pending_location)
        )
        filesystem, root_path = files.resolve_filesystem(self.location)
        for staging_dir in (
            staging_dir
            for staging_dir in staging_dirs
            if files.exists(f"{staging_dir}/{_WHOLE}")
        ):
            _, staging_path = files.resolve_filesystem(staging_dir)
            entries = filesystem.get_file_info(
                FileSelector(staging_path, recursive=True)
            )
            paths = [
                entry.path.removeprefix(f"{staging_path}/")
                for entry in entries
                if entry.extension == "parquet"
            ]
            # Each write has its own numbered subdirectory; the report's comes last.
            for path in sorted(path for path in paths if "/_" not in path):
                target = f"{root_path}/{path.partition('/')[2]}"
                filesystem.create_dir(posixpath.dirname(target))
                filesystem.move(f"{staging_path}/{path}", target)

    def _journal_files(self) -> list[str]:
        return sorted(
            entry.base_name
            for entry in files.children(self.journal_location)
            if entry.extension == "json"
        )

    def _read_entries(self, file_names: list[str]) -> list[dict]:
        contents = (
            files.read_bytes(f"{self.journal_location}/{name}") for name in file_names
        )
        return [
            json.loads(line) for content in contents for line in content.splitlines()
        ]


@dataclass(frozen=True)
class Run:
    """A single write session on a store."""

    generation: Generation
    schema_version: int
    claim: StoreLock
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def event(self, name: str, timestamp: datetime | None = None) -> dict:
        """Build a journal entry for this run. The timestamp defaults to the current time."""
        timestamp = timestamp or datetime.now(UTC)
        return {
            "event": name,
            "run_id": self.run_id,
            "at": timestamp.isoformat(),
            "schema_version": self.schema_version,
        }

    def add(self, batch_df: DataFrame, *order_by: str) -> None:
        """Deduplicate a batch and insert its new rows. Key columns are required; other table columns are optional."""
        with Workspace(self.generation.spark, "add") as workspace:
            self.append(workspace.stage(self.new_rows(batch_df, *order_by), "new"))

    def new_rows(self, batch_df: DataFrame, *order_by: str) -> DataFrame:
        """Return the first row by ``order_by`` for each key in the batch that is not already stored."""
        if self.generation.is_empty():
            return deduplicate_keep_first(batch_df, *order_by)
        return deduplicate_new_rows(batch_df, self.generation.table(KEY), *order_by)

    def append(self, df: DataFrame) -> None:
        """Append staged rows whose keys are known to be unique and new.

        Missing table columns are omitted from the files and read back as null, because encoding 450
        all-null columns takes several times as long as the rest of the write.
        """
        self._commit([repartition_for_write(df.to(subschema(df.columns)))])

    def append_reported(
        self, partitioned_dfs: Sequence[DataFrame], unit_stats_df: DataFrame
    ) -> None:
        """Append unique new rows already repartitioned for writing, and record per-unit stats in ``load_report``."""
        audit_columns = {
            "run_id": lit(self.run_id),
            "schema_version": lit(self.schema_version),
            "started_at": lit(self.started_at),
            "finished_at": current_timestamp(),
        }
        report_df = unit_stats_df.withColumns(audit_columns).to(
            StructType.fromDDL(_REPORT_SCHEMA)
        )
        self._commit(partitioned_dfs, report_df)

    def report(self) -> DataFrame:
        """Return the ``load_report`` rows for this run."""
        return self.generation.reports().where(col("run_id") == self.run_id)

    def _commit(
        self, partitioned_dfs: Sequence[DataFrame], report_df: DataFrame | None = None
    ) -> None:
        """Write the data and optional report concurrently, and publish them only if all writes succeed."""
        spark = self.generation.spark
        staging_dir = f"{self.generation.pending_location}/{uuid.uuid4().hex}"
        targets = [
            Generation(spark, f"{staging_dir}/{index}")
            for index in range(len(partitioned_dfs) + 1)
        ]
        writes = [
            (df.write.partitionBy("month"), target.table_location)
            for df, target in zip(partitioned_dfs, targets)
        ]
        writes += (
            []
            if report_df is None
            else [(report_df.write, targets[-1].report_location)]
        )
        filesystem, staging_path = files.resolve_filesystem(staging_dir)
        filesystem.create_dir(staging_path)
        try:
            with ThreadPoolExecutor() as pool:
                futures = [
                    pool.submit(inheritable_thread_target(spark)(writer.parquet), path)
                    for writer, path in writes
                ]
            for future in futures:
                future.result()
            self.claim.confirm()
        except Exception:
            filesystem.delete_dir(staging_path)
            raise
        files.write_bytes(f"{staging_dir}/{_WHOLE}", b"")
        self.generation.publish_pending()
        filesystem.delete_dir(staging_path)


class Store:
    """A drive stats store, created by its first run. The location must be accessible to all executors.

    All state is persisted on disk, so any session can open the store. Views are published in the catalog
    database ``database``, which defaults to a name derived from the location.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = files.qualify_location(spark, location)
        self.database = (
            database
            or f"drives_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )

    @contextmanager
    def run(self, clean: bool = False, take_over: bool = False) -> Iterator[Run]:
        """Open the store for writing; on success, record the ``closed`` event and publish the views.

        Raises ``SchemaTooNew`` before anything is written, unless ``clean`` discards the existing data.
        An older schema version is accepted and preserved. Raises ``StoreBusy`` if another run holds the lock
        or was killed while holding it; ``take_over`` takes the lock and blocks further commits from that run.
        """
        with self._sole_writer(take_over) as lock:
            current = self._find_current()
            generation = self._start_generation() if clean or not current else current
            run = self._begin(generation, lock)
            entries = [run.event("opened", run.started_at)]
            # The first journal entry activates a generation, so a clean reload defers it until the data is written.
            if not (clean and current):
                generation.note(entries.pop())
            yield run
            lock.confirm()
            generation.note(*entries, run.event("closed"))
            self.publish_views()

    def import_history(self, df: DataFrame) -> None:
        """Backfill an empty store with typed, already deduplicated rows, such as an export."""
        with self.run() as run:
            if not run.generation.is_empty():
                raise ValueError(
                    f"{self.location} already holds rows; add to it with Run.add or a load."
                )
            run.append(df)

    def compact(self) -> None:
        """Compact the table into a few large files. Each load adds a file to every month with late-arriving rows.

        Rows, reports, journal and schema version are copied to a new generation, which becomes current
        only once it is complete.
        """
        with self._sole_writer() as lock:
            current = self._current()
            run = self._begin(current, lock)
            new_generation = self._start_generation()
            for part_df in read_by_width(current.table()):
                replace(run, generation=new_generation).append(part_df)
            current.reports().hint("rebalance").write.parquet(
                new_generation.report_location
            )
            lock.confirm()
            new_generation.note(
                *current.journal(),
                run.event("opened", run.started_at),
                run.event("closed"),
            )
            self.publish_views()

    def rows(self) -> DataFrame:
        """Return a snapshot of the table with all 521 columns."""
        return self._current().table().drop("month")

    def populated_rows(self) -> DataFrame:
        """Return a snapshot without the empty SMART columns, for jobs that scan every column."""
        return drop_empty_columns(self.rows())

    def packed_rows(self) -> DataFrame:
        """Return a snapshot in packed format, for jobs that process all SMART values uniformly."""
        return read_packed(self._current().table())

    def load_report(self) -> DataFrame:
        """Return the load result for each file and archive member across all runs."""
        return self._current().reports()

    def runs(self) -> DataFrame:
        """Return each run's open and close timestamps. ``closed_at`` is null for runs that did not finish."""
        journal_df = self.spark.read.schema(_JOURNAL_SCHEMA).json(
            files.escape_glob(self._current().journal_location)
        )
        event_times = (
            expr(f"max(if(event = '{event}', at, NULL)) AS {event}_at")
            for event in ("opened", "closed")
        )
        return (
            journal_df.where("event != 'migrated'")
            .groupBy("run_id", "schema_version")
            .agg(*event_times)
        )

    def schema_version(self) -> int:
        return self._current().schema_version()

    def set_schema_version(self, version: int) -> None:
        """Record a new schema version, typically at the end of a migration."""
        with self._sole_writer() as lock:
            current = self._current()
            current.note(Run(current, version, lock).event("migrated"))

    def retired_locations(self) -> list[str]:
        """List generations superseded by a clean load or compaction. Delete them once no reader needs them."""
        current_location = self._current().location
        return [
            generation.location
            for generation in self._generations()
            if generation.location < current_location
        ]

    def publish_views(self) -> None:
        """Register the table and its views in this session and refresh their file listings."""
        catalog.publish(
            self.spark,
            self.database,
            f"{self.location}/catalog",
            self._current().table_location,
        )

    def view(self, name: str) -> DataFrame:
        """Return a published view, such as ``failure_rates``."""
        return self.spark.table(catalog.quote_identifier(self.database, name))

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query in the store's database, so published views need no database prefix."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(catalog.quote_identifier(self.database))
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _sole_writer(
        self, take_over: bool = False
    ) -> AbstractContextManager[StoreLock]:
        return sole_writer(f"{self.location}/writers", take_over)

    def _begin(self, generation: Generation, lock: StoreLock) -> Run:
        version = resolve_schema_version(generation.schema_version(), self.location)
        generation.publish_pending()
        return Run(generation, version, lock)

    def _generations(self) -> list[Generation]:
        names = sorted(entry.base_name for entry in files.children(self.location))
        return [
            Generation(self.spark, f"{self.location}/{name}")
            for name in names
            if name.startswith("generation-")
        ]

    def _find_current(self) -> Generation | None:
        return next(
            (
                gen
                for gen in reversed(self._generations())
                if gen.schema_version() is not None
            ),
            None,
        )

    def _current(self) -> Generation:
        if current := self._find_current():
            return current
        raise FileNotFoundError(f"There is no store at {self.location}.")

    def _start_generation(self) -> Generation:
        latest_no = max(
            (int(gen.location.rpartition("-")[2]) for gen in self._generations()),
            default=0,
        )
        generation = Generation(
            self.spark, f"{self.location}/generation-{latest_no + 1:06d}"
        )
        generation.create_table()
        return generation
