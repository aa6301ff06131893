"""Connected components and nearest-source search for graphs of any diameter.

A graph is a DataFrame of undirected edges with the columns ``node`` and ``neighbour``, both strings or both
integers. Both algorithms shrink the graph as they go and stage every iteration, so a lost executor costs one
iteration at most. A node's edges are only ever aggregated or joined, so its degree does not matter.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from hearthledger.functions.expressions import aliased_columns
from hearthledger.operators.joins import skew_safe_join
from hearthledger.sources.scratch import stage

# Pickle the shared UDF helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 1_000_000


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its ``label``, dropping self-loops, duplicate edges and unlabelled nodes."""
    labelled = skew_safe_join(
        edges, labels.selectExpr("node", "label AS one"), "node", "inner"
    )
    labelled = skew_safe_join(
        labelled,
        labels.selectExpr("node AS neighbour", "label AS other"),
        "neighbour",
        "inner",
    )
    contracted = labelled.where("one != other").select(
        *aliased_columns(node="least(one, other)", neighbour="greatest(one, other)")
    )
    return contracted.distinct()


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every node that has an edge with its ``component``, identified by a representative node.

    Each iteration repartitions the edges evenly and merges every node into the first node, in a new
    pseudo-random order, that it is connected to within any partition. That removes a constant fraction
    of the nodes in expectation, so the iteration count is logarithmic regardless of graph diameter.
    Partition size is capped at both ``edges_per_task`` and one core's share of the whole graph.
    """
    label_mappings: list[DataFrame] = []
    edges = stage(edges.select("node", "neighbour"))
    edge_count = edges.count()
    partition_size = min(
        edges_per_task,
        math.ceil(edge_count / edges.sparkSession.sparkContext.defaultParallelism),
    )
    while edge_count:
        partitioned_edges = edges.repartition(math.ceil(edge_count / partition_size))
        label_mappings.append(
            stage(
                _merge_labels_within_partitions(
                    partitioned_edges, step=len(label_mappings)
                )
            )
        )
        edges = stage(relabel(edges, label_mappings[-1]))
        edge_count = edges.count()

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = skew_safe_join(
            earlier, later.selectExpr("node AS label", "label AS final"), "label"
        )
        return joined.selectExpr("node", "coalesce(final, label) AS label")

    labels = (
        reduce(compose_mappings, reversed(label_mappings)) if label_mappings else edges
    )
    return labels.toDF("node", "component")


def find_min_reachable_nodes(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest node reachable from each node, given ``edges`` as rows of zero-based node id pairs."""
    root = np.arange(node_count)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    return root


def _merge_labels_within_partitions(edges: DataFrame, step: int) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        endpoint_codes, nodes = pd.factorize(pd.concat(frames).to_numpy().ravel())
        hashes = pd.util.hash_array(
            pd.util.hash_array(nodes, categorize=False) + np.uint64(step)
        ).view(np.int64)
        hash_order = np.argsort(hashes)
        root = find_min_reachable_nodes(
            np.argsort(hash_order)[endpoint_codes].reshape(-1, 2), len(nodes)
        )
        yield pd.DataFrame(
            {
                "node": nodes[hash_order],
                "label": nodes[hash_order[root]],
                "lot": hashes[hash_order[root]],
            }
        )

    node_type = edges.schema["node"].dataType.simpleString()
    candidate_labels = edges.mapInPandas(
        label_partition, f"node {node_type}, label {node_type}, lot bigint"
    )
    return candidate_labels.groupBy("node").agg(
        *aliased_columns(label="min(struct(lot, label)).label")
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for every node reachable from ``sources``.

    Ties go to the lowest source. This is a multi-source breadth-first search with one join per hop. After
    1, 2, 4, ... levels it prunes edges into visited nodes, so later hops along a long path scan little data.
    """
    remaining_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    levels = [stage(sources.select("node", *aliased_columns(hops="0", source="node")))]
    pruned_levels = 0
    while not (frontier := levels[-1]).isEmpty():
        if len(levels) >= 2 * pruned_levels:
            visited = _union(levels[pruned_levels:]).selectExpr("node AS neighbour")
            remaining_edges = stage(
                skew_safe_join(remaining_edges, visited, "neighbour", "left_anti")
            )
            pruned_levels = len(levels)
        neighbours = (
            skew_safe_join(remaining_edges, frontier, "node", "inner")
            .groupBy(*aliased_columns(node="neighbour"))
            .agg(*aliased_columns(hops="min(hops) + 1", source="min(source)"))
        )
        # Edges are undirected, so an already visited neighbour must be in one of the last two levels.
        levels.append(stage(neighbours.join(_union(levels[-2:]), "node", "left_anti")))
    return _union(levels)


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
