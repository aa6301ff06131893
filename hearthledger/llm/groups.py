"""Group near duplicates into connected components and select one representative per group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hearthledger.functions.expressions import aliased_columns
from hearthledger.operators.graphs import connected_components, find_min_reachable_nodes
from hearthledger.operators.joins import skew_safe_join


class SpanningForest:
    """Union-find structure that reduces the edges between a task's nodes to at most one per node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def link(self, left_indices: np.ndarray, right_indices: np.ndarray) -> None:
        """Connect each node at ``left_indices`` to the corresponding node at ``right_indices``."""
        root_pairs = self._root[
            self._numbers[np.column_stack([left_indices, right_indices])]
        ]
        self._root = find_min_reachable_nodes(root_pairs, len(self._root))[self._root]

    def edges(self) -> list[tuple[int, int]]:
        """Return (root, node) edges that form the same connected components as the input edges."""
        is_non_root = self._root != np.arange(len(self._root))
        return list(
            zip(
                self._nodes[self._root[is_non_root]].tolist(),
                self._nodes[is_non_root].tolist(),
            )
        )


def find_group_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with the smallest ``member`` of its connected component as ``leader``."""
    components = connected_components(edges.distinct())
    connected_nodes = nodes.join(components, "node")
    representatives = connected_nodes.groupBy("component").agg(
        *aliased_columns(leader="min(member)")
    )
    assignments = skew_safe_join(components, representatives, "component")
    return nodes.join(assignments, "node", "left").select(
        "node", *aliased_columns(leader="coalesce(leader, member)")
    )
