"""Load CSV files and archives into a store as they arrive.

The stream carries file notifications rather than file contents, like an object store's event queue. Spark's
built-in file source would skip names that start with ``.`` or ``_``, and cannot read archive members.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr

from platterwatch import files
from platterwatch.plans.load import (
    NOT_REACHED,
    commit,
    split_into_chunks,
    filter_unreported_units,
    read_typed,
)
from platterwatch.sinks.append import append_parquet
from platterwatch.sinks.store import Store
from platterwatch.sources.archives import list_units
from platterwatch.sources.discovery import (
    SOURCES_SCHEMA,
    Roots,
    find_sources,
    path_sort_key,
)
from platterwatch.streaming.job import MAX_BATCH_BYTES, StreamJob
from platterwatch.workspace import Workspace


class StreamLoader(StreamJob):
    """Loads queued files by arrival time, breaking ties by load order, and keeps the earliest record per key.

    Keys and reported units are deduplicated against the store itself, so replaying a batch is idempotent
    and late rows of any age are accepted. Rejected units are written to the store's load report.
    A loader killed mid-batch leaves the store locked; ``load([], store, take_over=True)`` releases the lock.
    """

    input_schema = SOURCES_SCHEMA
    needs_order = True

    def __init__(self, store: Store, folder: str):
        super().__init__(store.spark, folder)
        self.store = store
        self.inbox = f"{self.folder}/notices"
        self._max_batch_bytes = MAX_BATCH_BYTES

    def follow(self, roots: Roots) -> None:
        """Enqueue the new or modified files under the roots, load them, then stop."""
        with Workspace(self.spark, "watch") as workspace:
            self.announce(find_sources(roots, workspace))
        self.catch_up(self.inbox)

    def announce(self, sources: DataFrame) -> None:
        """Append a file notification for each source that does not have one yet."""
        if files.exists(self.inbox):
            notifications = self.spark.read.schema(SOURCES_SCHEMA).parquet(self.inbox)
            sources = sources.join(
                notifications, ["location", "size_bytes", "modified_at"], "left_anti"
            )
        append_parquet(sources.to(SOURCES_SCHEMA), self.inbox)

    def catch_up(self, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> None:
        """Load all queued files in arrival order, committing after roughly every ``max_batch_bytes`` of text."""
        self._max_batch_bytes = max_batch_bytes
        super().catch_up(input_dir)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrival_order = concat(
            expr("rpad(coalesce(string(modified_at), ''), 26)"), path_sort_key()
        )
        with self.store.run() as run, Workspace(self.spark, "arrivals") as workspace:
            reported = run.generation.reports().filter(col("status") != NOT_REACHED)
            units = filter_unreported_units(list_units(batch, arrival_order), reported)
            for chunk in split_into_chunks(
                units, workspace, max_bytes=self._max_batch_bytes
            ):
                with Workspace(self.spark, "installment") as staging:
                    commit(read_typed(chunk, staging), run, staging)

    def result(self) -> DataFrame:
        return self.store.rows()
