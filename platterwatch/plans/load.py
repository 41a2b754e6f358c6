"""The load pipeline: ingest directories of CSV files and ZIP archives and append new rows to the store.

::

    find sources -> list units -> read, map, cast and stage the records -> validate each unit
      -> keep complete records of valid units -> deduplicate -> exclude stored keys -> append, report

Every file is read once. All later steps use the staged records, so the stored rows and the load
report are always consistent. New rows are selected using only their keys; the full rows are
shuffled once, into the output file layout, and not at all if there is nothing to insert.
"""

import logging
import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, floor, lit, when

from platterwatch.operators.conform import to_typed_records
from platterwatch.operators.dedup import deduplicate_keep_first
from platterwatch.operators.ordering import with_running_total
from platterwatch.operators.packing import is_wide
from platterwatch.operators.validation import BAD_HEADER, VALID
from platterwatch.schema import KEY
from platterwatch.sinks.jdbc import DatabaseTable
from platterwatch.sinks.layout import repartition_selected_rows
from platterwatch.sinks.store import REPORT_COUNTS, Run, Store
from platterwatch.sources.archives import list_units
from platterwatch.sources.blocks import ORIGIN_COLUMNS
from platterwatch.sources.delivery import LOAD_ORDER, Delivery, read_delivery
from platterwatch.sources.discovery import Roots, find_sources, path_sort_key
from platterwatch.workspace import Workspace, checkpoint

log = logging.getLogger(__name__)

LOADED = "loaded"
NOT_REACHED = "not_reached"


class LoadHalted(Exception):
    """Raised when a strict load finds a header that does not match the table schema. Earlier units are stored."""

    def __init__(self, unit: Row, report: DataFrame):
        unit_name = (
            f"{unit.file_path}!{unit.member_name}" if unit.member_no else unit.file_path
        )
        super().__init__(f"The load stopped at {unit_name}: {unit.reason}.")
        self.file_path: str = unit.file_path
        self.member_no: int = unit.member_no
        self.column: str = unit.bad_name
        self.report = report


def load(
    roots: Roots,
    store: Store,
    *,
    clean: bool = False,
    strict: bool = False,
    resume: bool = False,
    take_over: bool = False,
    installments: int = 1,
    row_limit: int | None = None,
    on_commit: Callable[[int], None] | None = None,
) -> DataFrame:
    """Load the files under ``roots`` into a store, publish its views, and return this run's report.

    Each file or archive member is loaded atomically. The first complete record in load order is kept
    for each key, and stored rows are never updated, so reloading the same files is idempotent.

    :param roots: directories or individual files, in load order. Missing paths are ignored.
    :param clean: discard the store's rows, reports and views, and rebuild it from these roots only.
        An interrupted clean load leaves the store unchanged and must be restarted from the beginning.
    :param strict: stop at the first bad header and raise ``LoadHalted`` instead of skipping that unit.
    :param resume: skip units loaded by an earlier run, unless their file has changed.
    :param take_over: override a run that was killed with the store open instead of raising ``StoreBusy``.
    :param installments: commit in this many chunks, so that a crash loses only the current chunk.
    :param row_limit: stop after the unit that brings the new row count to this limit, e.g. for a trial run.
    :param on_commit: called after each chunk is committed, with the number of rows inserted.
    """
    if installments < 1:
        raise ValueError("A load needs at least one installment.")
    bad_header_unit = None
    remaining_rows = math.inf if row_limit is None else row_limit
    with store.run(clean, take_over) as run, Workspace(
        store.spark, "load"
    ) as load_workspace:
        units = list_units(find_sources(roots, load_workspace), path_sort_key())
        if resume:
            units = filter_unreported_units(
                units, run.generation.reports().filter(col("status") == LOADED)
            )
        for chunk in split_into_chunks(units, load_workspace, count=installments):
            if bad_header_unit or remaining_rows <= 0:
                run.append_reported([], _summarize_unread_units(chunk))
                continue
            with Workspace(store.spark, "installment") as chunk_workspace:
                delivery = read_typed(chunk, chunk_workspace)
                bad_header_unit = _first_bad_header(delivery) if strict else None
                commit_result = commit(
                    delivery,
                    run,
                    chunk_workspace,
                    bad_header_unit and bad_header_unit.unit_id,
                    remaining_rows,
                )
            if (
                bad_header_unit
                and commit_result.last_unit_id != bad_header_unit.unit_id
            ):
                bad_header_unit = None
            remaining_rows -= commit_result.rows
            if on_commit:
                on_commit(commit_result.rows)
    if bad_header_unit:
        raise LoadHalted(bad_header_unit, run.report())
    return run.report()


def load_database(
    roots: Roots, table: DatabaseTable, *, clean: bool = False, strict: bool = False
) -> DataFrame:
    """Load the files under ``roots`` into a relational database, with the same rules and views as ``load``.

    Returns each unit's ``status``, ``reason`` and number of ``records``. ``clean`` and ``strict`` behave as in
    ``load``, except that a clean load discards the old table as soon as the files have been read. A database
    with a newer schema version is rejected unless ``clean`` is set.
    """
    if not clean:
        table.schema_version()
    with Workspace(table.spark, "load") as workspace:
        delivery = read_typed(
            list_units(find_sources(roots, workspace), path_sort_key()), workspace
        )
        bad_header_unit = _first_bad_header(delivery) if strict else None
        is_reached = _up_to_unit(bad_header_unit and bad_header_unit.unit_id)
        with table.run(clean):
            table.deliver(
                deduplicate_keep_first(
                    delivery.records.filter(is_reached & col("is_complete")),
                    *LOAD_ORDER,
                )
            )
        status = when(is_reached, col("status")).otherwise(NOT_REACHED).alias("status")
        report = checkpoint(
            delivery.units.select(
                *ORIGIN_COLUMNS,
                status,
                when(is_reached, col("reason")).alias("reason"),
                "records",
            )
        )
    if bad_header_unit:
        raise LoadHalted(bad_header_unit, report)
    return report


def read_typed(units: DataFrame, workspace: Workspace) -> Delivery:
    """Read units into typed, packed records."""
    return read_delivery(
        units,
        workspace,
        lambda records: to_typed_records(records.drop(*ORIGIN_COLUMNS)),
        complete=F.expr("int(is_complete)"),
        uncastable=F.expr("if(is_complete, cells_uncastable, 0)"),
    )


class CommitResult(NamedTuple):
    """The number of rows a commit inserted and, if it stopped early, the ID of the last unit it processed."""

    rows: int
    last_unit_id: str | None


def commit(
    delivery: Delivery,
    run: Run,
    workspace: Workspace,
    last_unit_id: str | None = None,
    row_limit: float = math.inf,
) -> CommitResult:
    """Atomically append a typed delivery's new rows and its report to the store.

    Units after ``last_unit_id``, or after the one that brings the new row count to ``row_limit``, are not loaded.
    """
    candidates_df = delivery.records.filter(
        _up_to_unit(last_unit_id) & col("is_complete")
    )
    new_keys_df = run.new_rows(
        candidates_df.select(*KEY, *LOAD_ORDER, is_wide()), *LOAD_ORDER
    )
    new_keys_df, metrics = workspace.stage_and_measure(
        new_keys_df, "new", rows=F.count("*")
    )
    if (inserted_count := metrics["rows"]) >= row_limit:
        cumulative_counts_df = with_running_total(
            new_keys_df.groupBy("unit_id").count(), "rows", col("count"), ["unit_id"]
        )
        last_unit_id, _, inserted_count = (
            cumulative_counts_df.filter(col("rows") >= row_limit)
            .orderBy("unit_id")
            .first()
        )
        new_keys_df = new_keys_df.filter(_up_to_unit(last_unit_id))
    report = _summarize_units(
        delivery.units.withColumn("reached", _up_to_unit(last_unit_id)), new_keys_df
    )
    run.append_reported(
        (
            repartition_selected_rows(
                candidates_df.filter(_up_to_unit(last_unit_id)), new_keys_df
            )
            if inserted_count
            else []
        ),
        report,
    )
    log.info("Run %s stored %d rows", run.run_id, inserted_count)
    if delivery.rejected_units:
        log.warning(
            "Run %s rejected %d files or members; see load_report",
            run.run_id,
            delivery.rejected_units,
        )
    return CommitResult(inserted_count, last_unit_id)


def filter_unreported_units(units: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the units that are not in ``reports``, or whose file has changed since it was reported."""
    return units.join(
        reports, ["location", "size_bytes", "modified_at", "member_no"], "left_anti"
    )


def split_into_chunks(
    units: DataFrame, workspace: Workspace, count: int = 1, max_bytes: float = math.inf
) -> list[DataFrame]:
    """Split units, in load order, into ``count`` chunks of similar byte size, or more to stay near ``max_bytes`` each."""
    if count == 1 and max_bytes == math.inf:
        return [units]
    weight = col("text_bytes") + 1
    units, totals = workspace.stage_and_measure(
        units, "units", weight=coalesce(F.sum(weight), lit(1))
    )
    target_bytes = min(totals["weight"] / count, max_bytes)
    if target_bytes >= totals["weight"]:
        return [units]
    chunked_df = with_running_total(units, "installment", weight, ["unit_id"])
    chunked_df = chunked_df.withColumn(
        "installment", floor((col("installment") - weight / 2) / target_bytes)
    )
    chunked_df, metrics = workspace.stage_and_measure(
        chunked_df, "installments", numbers=collect_set("installment")
    )
    return [
        chunked_df.filter(col("installment") == chunk_id).drop("installment")
        for chunk_id in sorted(metrics["numbers"])
    ]


def _first_bad_header(delivery: Delivery) -> Row | None:
    return delivery.units.filter(col("status") == BAD_HEADER).orderBy("unit_id").first()


def _up_to_unit(last_unit_id: str | None) -> Column:
    return col("unit_id") <= last_unit_id if last_unit_id else lit(True)


def _summarize_unread_units(units: DataFrame) -> DataFrame:
    """Build report rows for units that were not read because the load stopped early."""
    zero_counts = dict.fromkeys(REPORT_COUNTS, lit(0))
    return units.withColumns(
        {"status": lit(NOT_REACHED), "reason": lit(None).cast("string"), **zero_counts}
    )


def _summarize_units(units: DataFrame, new_keys_df: DataFrame) -> DataFrame:
    """Build report rows with each unit's final status and record counts."""
    inserted_counts_df = new_keys_df.groupBy("unit_id").agg(
        F.count("*").alias("inserted")
    )
    count_exprs = {
        "rows_read": "records",
        "rows_incomplete": "records - complete",
        "rows_duplicate": "complete - coalesce(inserted, 0)",
        "rows_inserted": "coalesce(inserted, 0)",
        "cells_uncastable": "uncastable",
    }
    return units.join(inserted_counts_df, "unit_id", "left").selectExpr(
        "* EXCEPT (status, reason)",
        f"CASE WHEN NOT reached THEN '{NOT_REACHED}' WHEN status = '{VALID}' THEN '{LOADED}' ELSE status END AS status",
        "if(reached, reason, NULL) AS reason",
        *(
            f"if(reached AND status = '{VALID}', {expr}, 0L) AS {name}"
            for name, expr in count_exprs.items()
        ),
    )
