"""Connected components, computed locally on arrays or distributed on DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.operators.lookup import LookupTable
from tablelab.sources.tables import materialize_to_parquet


class DisjointSets:
    """Vectorized union-find over ``range(n)``. The root of a set is its smallest member."""

    def __init__(self, n: int):
        self._parent = np.arange(n)

    def roots(self, members: np.ndarray) -> np.ndarray:
        """Return the root of each member's set."""
        roots = self._parent[members]
        while (roots != (parents := self._parent[roots])).any():
            self._parent[roots] = self._parent[parents]
            roots = self._parent[roots]
        self._parent[members] = roots
        return roots

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left, right = (
                np.maximum(left, right)[is_disjoint],
                np.minimum(left, right)[is_disjoint],
            )
            np.minimum.at(self._parent, left, right)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to ``root``, the smallest node in its component.

    Roots themselves are omitted. In each iteration a node takes its smallest neighbour as parent
    and shortcuts to its grandparent, and all other edges are rewired to their endpoints' parents
    (after Liu and Tarjan, 2019). The edge count never grows and path lengths halve. Each iteration
    is materialized, and high-degree nodes are always aggregated or salted to avoid skew.
    """
    edges = materialize_to_parquet(_orient_edges(input_edges.select("a", "b")), "links")
    while True:
        parents = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        parents = LookupTable(parents, "node")
        joined = parents.join(edges, "a", spread_by="b").withColumnRenamed(
            "root", "above_a"
        )
        joined = parents.join(joined, "b", spread_by="a")
        is_parent_edge = F.col("b") == F.col("above_a")
        rewired = joined.select(
            F.when(is_parent_edge, F.col("a")).otherwise(F.col("above_a")).alias("a"),
            F.coalesce("root", "b").alias("b"),
            (is_parent_edge & F.col("root").isNull()).alias("settled"),
        )
        edges = materialize_to_parquet(_orient_edges(rewired), "links")
        if edges.where("NOT settled").isEmpty():
            return parents.table


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").withColumns(
        {"a": F.greatest("a", "b"), "b": F.least("a", "b")}
    )
