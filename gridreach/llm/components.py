"""Connected components over edges between ids, computed first within each task and then across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridreach.llm.frames import Store, join_back


class Forest:
    """Union-find over the nodes of one batch, so a task emits one edge per node regardless of how many it finds."""

    def __init__(self, row_nodes: np.ndarray) -> None:
        self.nodes, self.place = np.unique(row_nodes, return_inverse=True)
        self._root = np.arange(len(self.nodes))

    @property
    def parents(self) -> np.ndarray:
        """The smallest node id in each node's component, aligned with ``nodes``."""
        return self.nodes[self._root]

    def join(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of the nodes at each pair of row indices."""
        endpoints = self.place[np.stack([left_rows, right_rows])]
        while (
            endpoints := self._root[
                endpoints[:, self._root[endpoints[0]] != self._root[endpoints[1]]]
            ]
        ).size:
            np.minimum.at(self._root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(compressed := self._root[self._root], self._root):
                self._root = compressed


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each ``node`` with its component's smallest node id as ``component_id``, omitting that smallest node.

    Edges must satisfy ``parent <= node``. Large-star and small-star steps (Kiveris et al., 2014) alternate until the
    graph is a star forest. The number of steps is logarithmic in the longest path and no step increases the edge
    count. Edges of high-degree nodes are only aggregated or joined, never collected.
    """
    edges = store(edges.select("node", "parent").filter("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component_id")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    joined_df = join_back(
        edges, _min_parents(edges).toDF("parent", "least"), "parent", "left"
    )
    return joined_df.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        join_back(edges, _min_parents(edges), "node")
        .select(child, "least")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a parent has exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    flagged_df = endpoints_df.groupBy("node").agg(
        F.expr("any(is_child) AND count(*) > 1").alias("tangled")
    )
    return flagged_df.filter("tangled").count() == 0
