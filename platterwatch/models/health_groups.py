"""Cluster drives by their error profile with k-means.

MLlib's KMeans uses random initialization and may return fewer clusters than requested. This implementation
starts from the split into drives with and without errors, which it can only improve on, and reseeds empty
clusters. It iterates over distinct points weighted by drive count, since most drives share a single point.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from platterwatch.functions.days import select_dated_rows
from platterwatch.functions.smart import WARNING_COLUMNS
from platterwatch.schema import DRIVE_KEY
from platterwatch.workspace import checkpoint, checkpoint_and_count

Point = list[float]

# K-means has converged once at most this fraction of the drives would be reassigned.
CONVERGENCE_THRESHOLD = 0.004


def assign_health_groups(df: DataFrame, group_count: int = 5) -> DataFrame:
    """Return each drive's ``health_group`` and its ``distance`` from that cluster's mean.

    A drive's feature vector is ln(1 + raw) of the warning attributes in its latest report.
    """
    feature_aggs = (
        expr(f"log1p(greatest(max_by({name}, day), 0)) AS {name}")
        for name in WARNING_COLUMNS
    )
    drives_df = checkpoint(
        select_dated_rows(df, *DRIVE_KEY, *WARNING_COLUMNS)
        .groupBy(*DRIVE_KEY)
        .agg(F.max("day").alias("last_day"), *feature_aggs)
    )
    points_df, point_count = checkpoint_and_count(
        drives_df.groupBy(*WARNING_COLUMNS).agg(count("*").alias("drives"))
    )
    centres, means = _run_kmeans(points_df, min(group_count, point_count))

    assigned_df = drives_df.selectExpr(
        "*", f"{_nearest_centre_expr(centres)} AS health_group"
    )
    return assigned_df.selectExpr(
        *DRIVE_KEY,
        "last_day",
        "health_group",
        f"sqrt({_squared_distances_expr(means)}[health_group]) AS distance",
    )


def _run_kmeans(points_df: DataFrame, k: int) -> tuple[list[Point], list[Point]]:
    """Return the centres that assign the points to ``k`` clusters, and the means of those clusters.

    Every iteration that reassigns a point lowers the squared error, so the loop terminates.
    """
    clusters = _summarize_clusters(points_df, f"int({' + '.join(WARNING_COLUMNS)} > 0)")
    prev_centres = []
    centres = [cluster.mean for cluster in clusters]
    while True:
        clusters = _summarize_clusters(
            points_df,
            _nearest_centre_expr(centres),
            _nearest_centre_expr(prev_centres),
            f"array_min({_squared_distances_expr(centres)})",
        )
        if prev_centres and sum(
            cluster.moved for cluster in clusters
        ) <= CONVERGENCE_THRESHOLD * sum(cluster.drives for cluster in clusters):
            return prev_centres, centres
        prev_centres = centres
        centres = [cluster.mean for cluster in clusters]
        if len(clusters) < k:
            cluster_to_split = max(
                (cluster for cluster in clusters if cluster.points > 1),
                key=lambda cluster: cluster.worst_error,
            )
            prev_centres = []
            centres = [*centres, cluster_to_split.worst_point]
        elif not clusters:
            return [], []


def _summarize_clusters(
    points_df: DataFrame,
    cluster_sql: str,
    prev_cluster_sql: str = "NULL",
    squared_distance_sql: str = "0",
) -> list[Row]:
    """Collect one summary row per non-empty cluster, ordered by cluster index."""
    assigned_df = points_df.selectExpr(
        "*",
        f"{cluster_sql} AS number",
        f"{prev_cluster_sql} AS previous",
        f"drives * {squared_distance_sql} AS error",
    )
    mean_sql = ", ".join(
        f"sum(drives * {name}) / sum(drives)" for name in WARNING_COLUMNS
    )
    max_error_sql = f"max(struct(error, array({', '.join(WARNING_COLUMNS)}) AS point))"
    aggregates = [
        "count(*) AS points",
        "sum(drives) AS drives",
        "sum(if(number = previous, 0, drives)) AS moved",
        f"array({mean_sql}) AS mean",
        f"{max_error_sql}.error AS worst_error",
        f"{max_error_sql}.point AS worst_point",
    ]
    return sorted(assigned_df.groupBy("number").agg(*map(expr, aggregates)).collect())


def _nearest_centre_expr(centres: list[Point]) -> str:
    distances_sql = _squared_distances_expr(centres)
    return f"int(array_position({distances_sql}, array_min({distances_sql}))) - 1"


def _squared_distances_expr(centres: list[Point]) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value:.17e}, 2)"
            for name, value in zip(WARNING_COLUMNS, centre)
        )
        for centre in centres
    )
    return f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>)"
