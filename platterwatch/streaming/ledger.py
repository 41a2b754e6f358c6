"""Deduplicate feed rows across batches, keeping the row with the lowest ``load_seq`` for each key.

``dropDuplicates`` would keep whichever row it saw first, but the row to keep may arrive in a later batch
than its duplicate. The changelog then retracts the duplicate, so downstream aggregates can be corrected
incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platterwatch.functions.days import parse_calendar_day, to_year_month
from platterwatch.operators.dedup import (
    deduplicate_new_rows,
    deduplicate_keep_first,
    find_candidate_matches,
)
from platterwatch.schema import KEY
from platterwatch.sinks.batches import BatchLog


class Changelog:
    """A log of row insertions (``weight`` 1) and retractions (``weight`` -1).

    It stores the key, ``load_seq`` and the columns declared in ``value_fields``, such as
    ``"failure smallint"``. Rows whose key exists in ``history`` are ignored. The log is partitioned
    by month, so a batch reads only the partitions that it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        value_fields: Sequence[str],
        history: DataFrame | None = None,
    ):
        columns = [
            *(f"{name} string" for name in KEY),
            "load_seq bigint",
            *value_fields,
        ]
        self._log = BatchLog(
            spark, location, ", ".join([*columns, "weight int", "month int"])
        )
        self._values = [
            name
            for name in self._log.schema.names
            if name not in (*KEY, "weight", "month")
        ]
        self._history = (
            None
            if history is None
            else history.select(*KEY, *{"month"}.intersection(history.columns))
        )

    def record(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch idempotently and return its weighted changes."""
        if not self._log.is_applied(batch_id):
            changes = self._changes(batch.selectExpr(*KEY, *self._values), batch_id)
            self._log.write(
                batch_id,
                changes.withColumn("month", to_year_month(parse_calendar_day())),
            )
        return self._log.batch(batch_id).drop("month")

    def counted(self) -> DataFrame:
        """Return the inserted rows that have not been retracted."""
        entries = self._log.read().drop("month")
        return (
            entries.filter("weight = 1")
            .join(entries.filter("weight = -1"), "load_seq", "left_anti")
            .drop("weight")
        )

    def retired_locations(self) -> list[str]:
        return self._log.retired_locations()

    def _changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if self._history is None:
            incoming = deduplicate_keep_first(batch, "load_seq")
        else:
            incoming = deduplicate_new_rows(batch, self._history, "load_seq")
        if self._log.is_empty():
            return incoming.withColumn("weight", lit(1))

        existing = deduplicate_keep_first(
            find_candidate_matches(
                self._log.read(before=batch_id).filter("weight = 1"), batch
            ),
            "load_seq",
        )
        values_sql = ", ".join(self._values)
        joined = incoming.selectExpr(
            *KEY, f"struct({values_sql}, 1 AS weight) AS challenger"
        ).join(
            existing.selectExpr(*KEY, f"struct({values_sql}, -1 AS weight) AS holder"),
            KEY,
            "left",
        )
        upserts = joined.filter(
            "holder IS NULL OR challenger.load_seq < holder.load_seq"
        )
        return upserts.selectExpr(*KEY, "inline(array(challenger, holder))").filter(
            "weight IS NOT NULL"
        )
