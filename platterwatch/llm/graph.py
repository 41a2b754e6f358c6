"""Connected components, implemented using only the DataFrame API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from platterwatch.llm.tables import StagedTable, stage
from platterwatch.workspace import Workspace


class ConnectedComponents:
    """Incrementally track the connected components of a graph with integer nodes.

    ``roots`` maps each non-root ``node`` to its ``root``, the smallest node in its component.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self.roots = StagedTable(
            workspace.spark.range(0).selectExpr("id AS node", "id AS root"), 0, 0, {}
        )

    def add(self, edges: StagedTable) -> None:
        """Merge the components of each edge's endpoints ``a`` and ``b``.

        Each iteration attaches every component to its smallest neighbour and drops intra-component
        edges. Every two iterations at least halve the number of components that still have an edge.
        """
        if edges.count and self.roots.count:
            edges = self._between_components(edges.rows)
        while edges.count:
            directed_df = edges.rows.filter("a != b").selectExpr(
                "greatest(a, b) AS node", "least(a, b) AS root"
            )
            parents_df = directed_df.groupBy("node").agg(F.min("root").alias("root"))
            self._flatten(
                stage(
                    self._workspace,
                    self.roots.rows.select("node", "root").union(parents_df),
                    "hooks",
                )
            )
            edges = self._between_components(edges.rows)

    def label(
        self, df: DataFrame, node_col: str = "node", output_col: str = "component"
    ) -> DataFrame:
        """Add a column with each row's component id, which is the smallest node in the component."""
        joined_df = df.join(
            self.roots.lookup(col("node").alias(node_col), "root"), node_col, "left"
        )
        return joined_df.withColumn(output_col, coalesce("root", node_col)).drop("root")

    def _flatten(self, forest: StagedTable) -> None:
        """Point every node at its root by pointer jumping, which halves the tree depth on each iteration."""
        self.roots = forest
        while self.roots.measures.get("moved", True):
            grandparents_df = self.label(
                self.roots.rows.select("node", col("root").alias("parent")),
                "parent",
                "top",
            )
            updated_df = grandparents_df.selectExpr(
                "node", "top AS root", "top != parent AS moved"
            )
            self.roots = stage(
                self._workspace, updated_df, "roots", moved=count_if("moved")
            )

    def _between_components(self, edges_df: DataFrame) -> StagedTable:
        cross_edges_df = self.label(
            self.label(edges_df.select("a", "b"), "a", "a"), "b", "b"
        ).filter("a != b")
        return stage(
            self._workspace,
            cross_edges_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct(),
            "links",
        )
