from collections import defaultdict

from pyspark.sql import functions as F

from platterwatch.llm import repeats
from platterwatch.workspace import Workspace
from tests.support import assert_same_rows


def test_rare_and_frequent_hashes_are_counted_exactly(spark, rng, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_HASHES", 200)
    counts = [1] * 3000 + [*range(2, 70), 127, 128, 129, 4000]
    hashes = [
        value for count in counts for value in [rng.randrange(-(2**63), 2**63)] * count
    ]
    rng.shuffle(hashes)
    positions_by_hash = defaultdict(list)
    for position, value in enumerate(hashes):
        positions_by_hash[value].append(position)
    expected = [
        (position, len(positions), positions[0], positions[-1])
        for positions in positions_by_hash.values()
        if len(positions) > 1
        for position in positions
    ]
    hashes_df = spark.createDataFrame(list(enumerate(hashes)), "place long, hash long")
    with Workspace(spark, "repeats") as workspace:
        with repeats.repeat_detection_conf(spark, 4):
            staged_df = workspace.stage(
                repeats.repeats(hashes_df, len(hashes), len(hashes).bit_length()),
                "found",
            )
        result = repeats.with_hot_hash_counts(workspace, staged_df)
        assert_same_rows(result.select("place", "count", "first", "last"), expected)


def test_hot_hash_does_not_skew_its_shard(spark):
    hashes_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "id AS place", "xxhash64(if(id % 2 = 0, -1, id)) AS hash"
    )
    shard_sizes = (
        repeats._shard_hashes(hashes_df, 200_000, 100, 18)
        .select("surplus", F.size("items"))
        .collect()
    )
    assert sum(size for _, size in shard_sizes) == 200_000
    assert max(size for surplus, size in shard_sizes if not surplus) < 2000
