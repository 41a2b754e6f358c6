"""Find connected members of hash buckets without enumerating all pairs in each bucket.

1. Compare every member with its bucket's **leader**, the node whose buckets have the largest total size.
   Among near-duplicates this is the one closest to the original, so this linear pass links nearly all of them.
2. Skip buckets whose non-leader members are now in one component, since further edges would change nothing.
3. In the remaining buckets, compare members outside the largest component with all members, using
   bounded-size **tiles** that are distributed across tasks.

The resulting components are identical to those of an all-pairs comparison within every bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from platterwatch.llm.graph import ConnectedComponents
from platterwatch.llm.tables import StagedTable, stage, compute_task_count
from platterwatch.workspace import Workspace

ENTRIES_PER_TASK = 1_000_000


def build_candidate_buckets(
    workspace: Workspace, nodes: StagedTable, keys: list[Column], *passthrough_cols: str
) -> tuple[StagedTable, StagedTable]:
    """Assign each ``node`` to one bucket per key, and keep the buckets with at least two nodes.

    Returns the members (``bucket``, ``node``, ``leader``) and the distinct nodes, both with the passthrough columns.
    """
    num_tasks = compute_task_count(
        workspace.spark, nodes.count * len(keys), ENTRIES_PER_TASK
    )
    entries_df = nodes.rows.repartition(num_tasks).select(
        explode(array(*keys)).alias("bucket"), "node", *passthrough_cols
    )
    bucket_sizes = stage(
        workspace, entries_df.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    collisions_df = stage(
        workspace, entries_df.join(bucket_sizes.lookup(), "bucket"), "entries"
    ).rows
    return assign_bucket_leaders(workspace, collisions_df, *passthrough_cols)


def assign_bucket_leaders(
    workspace: Workspace, collisions_df: DataFrame, *passthrough_cols: str
) -> tuple[StagedTable, StagedTable]:
    """Build the result of ``build_candidate_buckets`` from materialized (``bucket``, ``count``, ``node``) rows."""
    candidates = stage(
        workspace,
        collisions_df.groupBy("node", *passthrough_cols).agg(
            F.sum("count").alias("company")
        ),
        "candidates",
    )
    by_bucket = collisions_df.join(
        candidates.lookup("node", "company"), "node"
    ).groupBy("bucket")
    leaders = stage(
        workspace, by_bucket.agg(max_by("node", "company").alias("leader")), "leaders"
    )
    return (
        stage(
            workspace,
            collisions_df.drop("count").join(leaders.lookup(), "bucket"),
            "members",
        ),
        candidates,
    )


def build_leader_pairs(members: StagedTable) -> DataFrame:
    """Return the distinct pairs of a leader ``a`` and another member ``b`` of its bucket."""
    return (
        members.rows.filter("node != leader")
        .selectExpr("leader AS a", "node AS b")
        .distinct()
    )


def join_pair_attributes(
    pairs_df: DataFrame, nodes: StagedTable, *columns: str
) -> DataFrame:
    """Join the given node columns onto both sides of each pair, as ``a_<column>`` and ``b_<column>``."""
    for side in "ba":
        lookup_df = nodes.lookup(
            col("node").alias(side),
            *(col(name).alias(f"{side}_{name}") for name in columns),
        )
        pairs_df = pairs_df.join(lookup_df, side)
    return pairs_df


def unsettled(
    workspace: Workspace, members: StagedTable, components: ConnectedComponents
) -> StagedTable:
    """Return the non-leader members of buckets in which they span more than one ``component``."""
    non_leaders_df = components.label(
        members.rows.filter("node != leader").drop("leader")
    )
    bucket_flags_df = non_leaders_df.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    mixed_buckets = stage(
        workspace, bucket_flags_df.filter("mixed").select("bucket"), "mixed"
    )
    return stage(
        workspace,
        non_leaders_df.join(mixed_buckets.lookup(), "bucket", "left_semi"),
        "unsettled",
    )


def tiles(
    workspace: Workspace, members_df: DataFrame, weight: Column, block_weight: int
) -> DataFrame:
    """Replicate ``unsettled`` members into tiles, so each cross-component pair in a bucket shares exactly one tile.

    Members are hashed into blocks of about ``block_weight``, with separate blocks for the bucket's largest
    component. A tile (``bucket``, ``low``, ``high``) pairs two blocks, or one block with itself, and ``low``
    is always outside the largest component. Each row keeps its own ``block``.
    """
    component_weights_df = members_df.groupBy("bucket", "component").agg(
        F.sum(weight).alias("weight")
    )
    layout_df = component_weights_df.groupBy("bucket").agg(
        max_by("component", "weight").alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
        ceil(F.max("weight") / block_weight).alias("inner"),
    )
    joined_df = members_df.join(
        stage(workspace, layout_df.filter("outer > 0"), "layout").lookup(), "bucket"
    )
    in_largest = col("component") == col("largest")
    node_hash = xxhash64("node")
    outer_blocks = col("outer")
    inner_blocks = col("inner")
    replicated_df = joined_df.select(
        *members_df.columns,
        when(in_largest, outer_blocks + pmod(node_hash, inner_blocks))
        .otherwise(pmod(node_hash, outer_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks)
                - 1,
            )
        ).alias("partner"),
    )
    return replicated_df.selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
