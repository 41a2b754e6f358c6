"""Drive placement history and replacement lineage.

Only rows with a valid date and a complete slot key are used. A slot should hold one drive, but a placeholder
slot can hold any number, so slots are always reduced to one row per day before they are ordered by day.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.rates import is_failure
from platterwatch.operators.joins import (
    UNKNOWN_SIZE,
    SizeBound,
    fits_broadcast,
    join_skewed,
    size_aggregates,
    checkpoint_with_size,
)
from platterwatch.schema import DRIVE_KEY, SLOT_KEY
from platterwatch.workspace import checkpoint_and_measure

_SLOT_DAY_KEY = [*SLOT_KEY, "day"]


def build_placement_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each drive's slot. A reporting gap does not start a new period."""
    drive_window = Window.partitionBy(*DRIVE_KEY).orderBy("day")
    slot_changed = ~struct(*SLOT_KEY).eqNullSafe(
        lag(struct(*SLOT_KEY)).over(drive_window)
    )
    flagged_df = _select_rows_with_slot(df).withColumn(
        "arrival", when(slot_changed, col("day"))
    )
    period_groups = flagged_df.withColumn(
        "valid_from", F.max("arrival").over(drive_window)
    ).groupBy(*DRIVE_KEY, "valid_from", *SLOT_KEY)
    periods_df = period_groups.agg(
        F.max("day").alias("last_seen"), count("*").alias("days_reported")
    )
    return periods_df.withColumn(
        "valid_to",
        lead("valid_from").over(Window.partitionBy(*DRIVE_KEY).orderBy("valid_from")),
    )


def slot_replacements(df: DataFrame) -> DataFrame:
    """For each failure, find the next drive in its slot with a different serial number, and the days until replacement."""
    (failures_df, failures_size), placements_df = checkpoint_with_size(
        _select_rows_with_slot(df.filter("failure = 1"))
    ), _select_rows_with_slot(df)
    # Filtering out slots with no failures is only an optimization, so skip it if it would shuffle all rows by slot.
    if fits_broadcast(failures_size):
        placements_df = placements_df.join(
            broadcast(failures_df.select(*SLOT_KEY)), SLOT_KEY, "left_semi"
        )
    slot_days_df = _get_first_two_occupants(placements_df)

    # Scan in descending date order to backfill the next day on which the slot's occupancy changes.
    desc_window = Window.partitionBy(*SLOT_KEY).orderBy(desc("day"))
    single_serial = when(col("second").isNull(), col("first.serial_number"))
    occupancy_changed = coalesce(
        single_serial != lead(single_serial).over(desc_window), lit(True)
    )
    flagged_df = slot_days_df.select(
        *_SLOT_DAY_KEY,
        struct("day", "first", "second").alias("occupants"),
        occupancy_changed.alias("changes"),
    )
    next_change = last(when(col("changes"), col("occupants")), ignorenulls=True)
    lookahead_df = flagged_df.select(
        *_SLOT_DAY_KEY,
        lag("occupants").over(desc_window).alias("next"),
        next_change.over(desc_window.rowsBetween(Window.unboundedPreceding, -2)).alias(
            "change_after_next"
        ),
    )

    not_replaced_expr = (
        "next.second IS NULL AND next.first.serial_number = serial_number"
    )
    replacements_df = _join_on_slot_day(
        failures_df, failures_size, lookahead_df
    ).withColumn("later", expr(f"if({not_replaced_expr}, change_after_next, next)"))
    replacements_df = replacements_df.withColumn(
        "new",
        expr(
            "if(later.first.serial_number = serial_number, later.second, later.first)"
        ),
    )
    return replacements_df.selectExpr(
        *DRIVE_KEY,
        "day AS failed_day",
        "vault_id",
        "new.model AS new_model",
        "new.serial_number AS new_serial_number",
        "datediff(later.day, day) AS wait_days",
    )


def replacement_chains(df: DataFrame) -> DataFrame:
    """Trace each drive through its predecessors in its first slot, back to an origin drive with no predecessor.

    Uses pointer jumping: each iteration replaces a drive's ancestor with that ancestor's ancestor, so a chain
    of n drives takes log2(n) iterations. A predecessor always starts earlier, so there are no cycles.
    """
    links_df = _build_predecessor_links(
        _select_rows_with_slot(df, is_failure().alias("failed"))
    )
    resolved_dfs, sizes = [], []
    while True:
        links_df, metrics = checkpoint_and_measure(
            links_df,
            unfinished=count_if(~col("is_origin")),
            **size_aggregates(links_df),
        )
        sizes.append(SizeBound(metrics["rows"], metrics["bytes"]))
        all_links_df = reduce(DataFrame.union, resolved_dfs, links_df)
        if not metrics["unfinished"]:
            break
        resolved_dfs.append(links_df.filter("is_origin"))
        links_df = _jump_ancestor_pointers(
            links_df.filter("NOT is_origin"),
            all_links_df,
            SizeBound(*map(sum, zip(*sizes))),
        )
    return all_links_df.selectExpr(
        *DRIVE_KEY,
        "ancestor.model AS origin_model",
        "ancestor.serial_number AS origin_serial_number",
        "generation",
        "failed_on_way - int(failed) AS failed_before",
    )


def _select_rows_with_slot(df: DataFrame, *extra_cols: Column) -> DataFrame:
    return select_dated_rows(df, *DRIVE_KEY, *SLOT_KEY, *extra_cols).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in SLOT_KEY)
    )


def _join_on_slot_day(
    drives_df: DataFrame, drives_size: SizeBound, slot_days_df: DataFrame
) -> DataFrame:
    """Join drives on slot and day, using a broadcast or skew join so a placeholder slot does not overload one task."""
    if fits_broadcast(drives_size):
        return broadcast(drives_df).join(slot_days_df, _SLOT_DAY_KEY)
    return join_skewed(drives_df, slot_days_df, UNKNOWN_SIZE, _SLOT_DAY_KEY, DRIVE_KEY)


def _get_first_two_occupants(placements_df: DataFrame) -> DataFrame:
    """Per slot and day, return the ``first`` drive in key order and the ``second`` with a different serial number.

    Two are enough: whichever serial number is excluded, one of them is the top-ranked remaining drive.
    """
    deduped_df = _top_n_per_group(
        placements_df, 1, [*_SLOT_DAY_KEY, "serial_number"], ["model"]
    )
    rank_aggs = (
        F.min(when(col("place") == rank, struct(*DRIVE_KEY))) for rank in (1, 2)
    )
    aliased_aggs = (
        agg.alias(name) for agg, name in zip(rank_aggs, ("first", "second"))
    )
    return (
        _top_n_per_group(deduped_df, 2, _SLOT_DAY_KEY, DRIVE_KEY)
        .groupBy(*_SLOT_DAY_KEY)
        .agg(*aliased_aggs)
    )


def _top_n_per_group(
    df: DataFrame, n: int, partition_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the first ``n`` rows per group, ranked in ``place``. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _build_predecessor_links(placements_df: DataFrame) -> DataFrame:
    """Return each drive's ``ancestor``, the distance to it (``generation``), and whether it ``is_origin``.

    ``failed_on_way`` counts the failed drives on the path from the drive itself to its ancestor. The
    ancestor is included only once it is known to be the origin.
    """
    # Grouping by slot first lets Spark use a hash aggregation for the pass over all rows.
    drive_slots_df = placements_df.groupBy(*DRIVE_KEY, *SLOT_KEY).agg(
        F.min("day").alias("day"), F.max("failed").alias("failed")
    )
    drives_df = drive_slots_df.groupBy(*DRIVE_KEY).agg(
        F.min(struct("day", *SLOT_KEY)).alias("first"), F.max("failed").alias("failed")
    )
    occupants_df = _top_n_per_group(
        placements_df.drop("failed"), 1, _SLOT_DAY_KEY, DRIVE_KEY
    )
    previous_drive = lag(struct(*DRIVE_KEY)).over(
        Window.partitionBy(*SLOT_KEY).orderBy("day")
    )
    predecessors_df = occupants_df.select(
        *_SLOT_DAY_KEY, previous_drive.alias("predecessor")
    )
    return _join_on_slot_day(
        *checkpoint_with_size(drives_df.select(*DRIVE_KEY, "first.*", "failed")),
        predecessors_df,
    ).selectExpr(
        *DRIVE_KEY,
        "failed",
        "coalesce(predecessor, struct(model, serial_number)) AS ancestor",
        "int(predecessor IS NOT NULL) AS generation",
        "int(failed) AS failed_on_way",
        "predecessor IS NULL AS is_origin",
    )


def _jump_ancestor_pointers(
    unresolved_df: DataFrame, all_links_df: DataFrame, links_size: SizeBound
) -> DataFrame:
    ancestor_link = struct("ancestor", "generation", "failed_on_way", "is_origin")
    ancestors_df = all_links_df.select(
        struct(*DRIVE_KEY).alias("ancestor"), ancestor_link.alias("elder")
    )
    return join_skewed(
        unresolved_df, ancestors_df, links_size, ["ancestor"], DRIVE_KEY
    ).selectExpr(
        *DRIVE_KEY,
        "failed",
        "elder.ancestor",
        "generation + elder.generation AS generation",
        "failed_on_way + elder.failed_on_way AS failed_on_way",
        "elder.is_origin",
    )
