"""Read a delivery of files in a single pass, producing a status per unit and the records of valid units."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
)

from platterwatch.functions.cells import split_csv_cells, split_csv_records
from platterwatch.operators.headers import LAYOUT_COLUMNS, with_layout
from platterwatch.operators.joins import SizeBound, with_join_hint, join_skewed
from platterwatch.operators.ordering import with_running_total
from platterwatch.operators.validation import VALID, unit_status_columns
from platterwatch.sources.blocks import BLOCK_BYTES, read_blocks
from platterwatch.workspace import Workspace

# Composite sort key that puts records in load order.
LOAD_ORDER = ["unit_id", "block_at", "record_no"]

# Up to this many rejected units are excluded with a filter, which avoids an anti join on every read.
MAX_LISTED_UNITS = 1000

_ERROR_COLUMNS = ["read_error", "is_malformed", "bad_name"]


@dataclass(frozen=True)
class Delivery:
    """Staged units, each with ``status``, ``reason`` and ``records``, and the records of the valid units."""

    units: DataFrame
    records: DataFrame
    rejected_units: int
    blocks_size: SizeBound

    def numbered_records(self, load_rank: bool = False) -> DataFrame:
        """Return the records with a 1-based ``row_no`` per unit and, optionally, a 1-based global ``load_rank``.

        Only the per-block counts are sorted; each record's number is derived from its offset within the block.
        """
        unit_window = Window.partitionBy("unit_id").orderBy("block_at")
        blocks = self.records.groupBy("unit_id", "block_at").agg(
            count("*").alias("block_size")
        )
        blocks = blocks.withColumn("row_no", F.sum("block_size").over(unit_window))
        if load_rank:
            blocks = with_running_total(
                blocks, "load_rank", col("block_size"), ["unit_id", "block_at"]
            )
        offset_from_end = col("block_size") - 1 - col("record_no")
        rank_columns = {
            name: col(name) - offset_from_end
            for name in ("row_no", "load_rank")
            if name in blocks.columns
        }
        joined = self.records.join(
            with_join_hint(blocks, self.blocks_size), ["unit_id", "block_at"]
        )
        return joined.withColumns(rank_columns).drop("block_size", *LOAD_ORDER)


def read_delivery(
    units: DataFrame,
    workspace: Workspace,
    shape: Callable[[DataFrame], DataFrame],
    **unit_sums: Column,
) -> Delivery:
    """Read the given units, transform their records with ``shape``, and stage the result.

    ``shape`` receives records with ``file_path``, ``member_no``, ``member_name``, ``cells`` and a layout,
    and must pass through any other columns. A unit can fail validation on its last record, so all records
    are staged first and those of rejected units are filtered out afterwards. ``unit_sums`` are expressions
    over the transformed records to sum per unit.
    """
    units, size_metrics = workspace.stage_and_measure(
        units,
        "units",
        units=count("*"),
        total=F.sum("text_bytes"),
        largest=F.max("text_bytes"),
    )
    total_bytes = size_metrics["total"] or 0
    staged = workspace.stage(
        shape(
            split_records(read_blocks(units, total_bytes, size_metrics["largest"] or 0))
        ),
        "records",
    )

    is_rejected = col("status") != VALID
    # Upper bound for a unit or block row, which holds the unit ID and a few numeric columns.
    max_row_bytes = coalesce(F.max(octet_length("unit_id")), lit(0)) + 64
    units, status_metrics = workspace.stage_and_measure(
        _compute_unit_statuses(units, staged, unit_sums),
        "verdicts",
        rejected=count_if(is_rejected),
        row_bytes=max_row_bytes,
    )
    max_blocks = size_metrics["units"] + 2 * total_bytes // BLOCK_BYTES
    rejected_size, blocks_size = (
        SizeBound(rows, rows * status_metrics["row_bytes"])
        for rows in (status_metrics["rejected"], max_blocks)
    )
    records = staged.filter("record_no IS NOT NULL").drop(*_ERROR_COLUMNS)
    rejected = units.filter(is_rejected).select("unit_id")
    return Delivery(
        units,
        _exclude_units(records, rejected, rejected_size),
        status_metrics["rejected"],
        blocks_size,
    )


def split_records(blocks: DataFrame) -> DataFrame:
    """Split text blocks into records with ``cells``, layout columns and error columns.

    A block without records yields one row with a null ``record_no`` so that its errors are preserved.
    Records that cannot be mapped to the table's columns have null cells.
    """
    with_headers = blocks.selectExpr(
        "* EXCEPT (header)", f"{split_csv_cells('header')} AS header_names"
    )
    with_headers = with_layout(
        with_headers.selectExpr(
            "*", "header_names IS NULL OR text IS NULL AS is_garbled"
        )
    )
    records = with_headers.selectExpr(
        "* EXCEPT (text)",
        f"posexplode_outer({split_csv_records('text')}) AS (record_no, record)",
    )
    cell_count_matches = "array_size(cells) <=> size(column_nos)"
    return records.selectExpr(
        "* EXCEPT (record)", f"{split_csv_cells('record')} AS cells"
    ).selectExpr(
        f"* EXCEPT (is_garbled, cells, {', '.join(LAYOUT_COLUMNS)})",
        f"is_garbled OR (record_no IS NOT NULL AND NOT {cell_count_matches}) AS is_malformed",
        f"if(bad_name IS NULL AND {cell_count_matches}, cells, NULL) AS cells",
        *LAYOUT_COLUMNS,
    )


def _exclude_units(records: DataFrame, units: DataFrame, size: SizeBound) -> DataFrame:
    if size.rows > MAX_LISTED_UNITS:
        return join_skewed(records, units, size, ["unit_id"], ["block_at"], "left_anti")
    return (
        records.filter(~col("unit_id").isin([row.unit_id for row in units.collect()]))
        if size.rows
        else records
    )


def _compute_unit_statuses(
    units: DataFrame, staged: DataFrame, unit_sums: dict[str, Column]
) -> DataFrame:
    sums = {"records": expr("int(record_no IS NOT NULL)"), **unit_sums}
    # Group by the error columns first so that the pass over all records stays a hash aggregation.
    unit_stats = staged.groupBy("unit_id", *_ERROR_COLUMNS).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    unit_stats = unit_stats.groupBy("unit_id").agg(
        *(F.max(name).alias(name) for name in _ERROR_COLUMNS),
        *(F.sum(name).alias(name) for name in sums),
    )
    joined = units.withColumnRenamed("read_error", "open_error").join(
        unit_stats, "unit_id", "left"
    )
    error = coalesce("open_error", "read_error")
    status_columns = unit_status_columns(
        error, col("is_malformed"), col("records"), col("bad_name")
    )
    return joined.select("*", *status_columns).drop(
        "open_error", "read_error", "is_malformed"
    )
