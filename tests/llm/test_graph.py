from itertools import combinations, pairwise

from pyspark.sql.functions import collect_list, input_file_name, lit, struct

from platterwatch.llm import buckets
from platterwatch.llm.graph import ConnectedComponents
from platterwatch.llm.tables import stage
from platterwatch.workspace import Workspace


def test_shuffled_chain_and_star_each_form_one_component(spark, rng):
    chain = rng.sample(range(-50, 150), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 600)), (2000, 2000)]
    with Workspace(spark, "test") as workspace:
        components = ConnectedComponents(workspace)
        for edge_batch in (edges[::2], edges[1::2]):
            components.add(
                stage(
                    workspace,
                    spark.createDataFrame(edge_batch, "a long, b long"),
                    "links",
                )
            )
        roots = dict(components.roots.rows.select("node", "root").collect())
    assert roots == dict.fromkeys(range(-49, 150), -50) | dict.fromkeys(
        [999, *range(501, 600)], 500
    )


def test_tiles_have_bounded_size_and_cover_each_cross_component_pair_once(spark):
    members_df = spark.range(400).selectExpr(
        "1L AS bucket", "id AS node", "least(id, 60) AS component"
    )
    with Workspace(spark, "test") as workspace:
        tiled_df = buckets.tiles(workspace, members_df, lit(1), 20)
        tiles = (
            tiled_df.groupBy("low", "high")
            .agg(collect_list(struct("node", "block")))
            .collect()
        )
    candidate_pairs = [
        (left.node, right.node)
        for low, high, nodes in tiles
        for left, right in combinations(sorted(nodes), 2)
        if {left.block, right.block} == {low, high}
    ]
    assert sorted(candidate_pairs) == [
        (left, right) for left, right in combinations(range(400), 2) if left < 60
    ]
    assert max(len(nodes) for *_, nodes in tiles) < 70


def test_skewed_join_key_is_split_when_table_is_too_large_to_broadcast(
    spark, no_broadcasts
):
    session = spark.newSession()
    for conf_key in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{conf_key}", "50k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    with Workspace(session, "test") as workspace:
        joined_df = skewed_df.join(
            stage(workspace, session.range(1000).toDF("key"), "keys").lookup(),
            "key",
            "left",
        )
        hot_key_df = stage(workspace, joined_df, "joined").rows.filter("key = 0")
        rows_per_task = [
            count
            for _, count in hot_key_df.groupBy(input_file_name()).count().collect()
        ]
    assert sum(rows_per_task) > 100_000 and max(rows_per_task) < 10_000
