"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are indexed once. Each label's distinct vectors are hash-partitioned into shards of bounded
size, so a large label just has more shards. Each index is built once and staged, and every vector queries
every shard of its label. Before each search, the beam width is increased until recall against brute force
reaches the target. Every candidate pair is verified in double precision, and links are reduced to
counts and a spanning forest within the task.

Vectors are stored at their original precision and shuffled once to form the shards. Shard pairs are searched
in batches, so peak storage scales with the number of shards rather than the number of shard pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from hearthledger.functions.expressions import aliased_columns
from hearthledger.llm.groups import SpanningForest, find_group_representatives
from hearthledger.llm.hnsw import BATCH_SIZE, HnswGraph, paired_dot_products
from hearthledger.llm.packing import pack, unpack
from hearthledger.llm.tasks import map_records, apply_row_udf
from hearthledger.operators.graphs import connected_components
from hearthledger.operators.joins import skew_safe_join
from hearthledger.sources.scratch import stage, staged_briefly

SHARD_SIZE = 8_192
INITIAL_BEAM_WIDTH = 16
CALIBRATION_QUERIES = 192

# Above this dimensionality, shards hold proportionally fewer vectors.
_FULL_SHARD_DIMENSIONS = 256
# Tolerance that keeps the single-precision search from missing pairs due to rounding.
_PRECISION_MARGIN = 1e-4
_VECTOR_SPACE_KEY = ["label", "dimensions"]
_INDEX_COLUMNS = ["nodes", "copies", "vectors", "links"]
_SEARCH_RESULT_SCHEMA = "node bigint, neighbour bigint, links bigint"
# Number of shard pair batches to search before compacting the results to at most two rows per vector.
_WAVES_AT_ONCE = 16
_IS_VALID_EMBEDDING = """label IS NOT NULL
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x != 0)"""


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.98,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if they have the same ``label`` and dimensionality and the cosine similarity of their
    ``embedding`` is at least ``threshold``. ``n_links`` counts directly linked rows. ``component_id`` is the
    smallest id in the connected component, and the row with that id is kept. Rows are never linked if the
    label is null, or if the vector is null, empty, all zeros or contains a null or non-finite value.
    Duplicate rows are linked to each other. A null id is the component id only if the component has no other
    id. Empty input gives an empty result. Extra columns are ignored.

    :param recall: target recall for beam calibration. Pairs are searched in both directions, so fewer are missed.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1 or shard_size < 1:
        raise ValueError(
            "threshold and recall must lie above 0 and up to 1, and shard_size must be positive"
        )
    vector_key = f"if({_IS_VALID_EMBEDDING}, unhex(left(sha2(to_json(struct(label, embedding)), 256), 32)), NULL)"
    rows = embeddings.select("vec_id", "label", "embedding")
    rows = rows.select(
        "*", *aliased_columns(dimensions="size(embedding)", vector_key=vector_key)
    )
    valid_rows = rows.filter(_IS_VALID_EMBEDDING)
    keys = stage(rows.drop("embedding"))
    aggregations = aliased_columns(copies="count(*)", member="min(vec_id)")
    deduplicated = (
        keys.filter("vector_key IS NOT NULL")
        .groupBy("vector_key", *_VECTOR_SPACE_KEY)
        .agg(*aggregations)
    )
    nodes = stage(
        deduplicated.select("*", *aliased_columns(node="monotonically_increasing_id()"))
    )

    with staged_briefly(
        _build_shard_indexes(valid_rows, nodes, shard_size), embeddings.sparkSession
    ) as indexes:
        matches = _search_all_shards(indexes, threshold, recall)
    representatives = find_group_representatives(
        nodes.select("node", "member"), _select_edges(matches)
    )
    node_stats = nodes.join(representatives, "node").join(
        _sum_link_counts(matches), "node", "left"
    )
    node_stats = node_stats.select(
        "vector_key",
        "leader",
        *aliased_columns(n_links="copies - 1 + coalesce(links, 0)"),
    )

    joined = skew_safe_join(
        keys.select("vec_id", "vector_key"),
        node_stats.filter("n_links > 0"),
        "vector_key",
    )
    result = joined.select(
        "vec_id",
        *aliased_columns(
            n_links="coalesce(n_links, 0)", component_id="coalesce(leader, vec_id)"
        ),
    )
    return result.select("*", *aliased_columns(kept="vec_id <=> component_id"))


def _build_shard_indexes(
    embeddings: DataFrame, nodes: DataFrame, shard_size: int
) -> DataFrame:
    """Return one row per shard, with its HNSW graph and the number of ``shards`` for its label.

    Vectors are aggregated with ``collect_set``, so they are deduplicated map-side before the shuffle.
    """
    weighted_count = f"count(*) * greatest(dimensions / {_FULL_SHARD_DIMENSIONS}, 1)"
    spaces = stage(
        nodes.groupBy(*_VECTOR_SPACE_KEY).agg(
            *aliased_columns(
                space="min(node)", shards=f"ceil({weighted_count} / {shard_size})"
            )
        )
    )

    def group_by_shard(df: DataFrame, output_column: str, fields: str) -> DataFrame:
        aggregations = aliased_columns(
            **{output_column: f"sort_array(collect_set(struct(vector_key, {fields})))"}
        )
        shard = aliased_columns(shard="pmod(xxhash64(vector_key), shards)")
        return (
            skew_safe_join(df, spaces, _VECTOR_SPACE_KEY, "inner")
            .groupBy("space", "shards", *shard)
            .agg(*aggregations)
        )

    element_type = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    points = group_by_shard(
        embeddings, "points", f"CAST(embedding AS ARRAY<{element_type}>) AS embedding"
    )
    shards = points.join(
        group_by_shard(nodes, "members", "node, copies").hint("merge"),
        ["space", "shards", "shard"],
    )
    index_columns = aliased_columns(
        nodes="members.node",
        copies="members.copies",
        vectors="flatten(points.embedding)",
    )
    links = apply_row_udf(_build_links, "binary", "vectors", "size(nodes)").alias(
        "links"
    )
    return shards.select("space", "shards", "shard", *index_columns).select("*", links)


def _build_links(vectors: np.ndarray, count: int) -> bytes:
    return pack(
        HnswGraph(_l2_normalise(_to_scaled_vectors(vectors, count))).links.ravel() + 1
    )


def _to_scaled_vectors(flat_values: np.ndarray, count: int) -> np.ndarray:
    vectors = flat_values.astype(float).reshape(count, -1)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _search_all_shards(
    indexes: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Search each shard against itself without a shuffle, then against every other shard of its label."""
    search = partial(_search_shard_pairs, threshold=threshold, recall=recall)
    matches = stage(
        map_records(indexes.select(*_INDEX_COLUMNS), search, _SEARCH_RESULT_SCHEMA)
    )
    for pair_batches in batched(iter_shard_pair_batches(indexes), _WAVES_AT_ONCE):
        with ExitStack() as stack:
            searches = (
                staged_briefly(
                    map_records(pairs, search, _SEARCH_RESULT_SCHEMA),
                    indexes.sparkSession,
                )
                for pairs in pair_batches
            )
            matches = reduce(
                DataFrame.unionByName, map(stack.enter_context, searches), matches
            )
            star_edges = (
                connected_components(_select_edges(matches))
                .toDF("node", "neighbour")
                .filter("node != neighbour")
            )
            matches = stage(
                star_edges.unionByName(
                    _sum_link_counts(matches), allowMissingColumns=True
                )
            )
    return matches


def _sum_link_counts(matches: DataFrame) -> DataFrame:
    return (
        matches.filter("links IS NOT NULL")
        .groupBy("node")
        .agg(*aliased_columns(links="sum(links)"))
    )


def _select_edges(matches: DataFrame) -> DataFrame:
    return matches.filter("links IS NULL").select("node", "neighbour")


def iter_shard_pair_batches(indexes: DataFrame) -> Iterator[DataFrame]:
    """Yield each pair of shards within a label exactly once, in batches of about one pair per shard or per core.

    A label's shards form a ring, and each batch pairs every shard with those a given range of distances ahead.
    """
    max_shards, n_paired_shards = (
        indexes.filter("shards > 1")
        .selectExpr("coalesce(max(shards), 0)", "count(*)")
        .first()
    )
    distances_per_batch = math.ceil(
        indexes.sparkSession.sparkContext.defaultParallelism / max(n_paired_shards, 1)
    )
    for distances in batched(range(1, max_shards // 2 + 1), distances_per_batch):
        distance_expr = f"explode(sequence({distances[0]}L, least({distances[-1]}, shards DIV 2))) AS distance"
        shards = indexes.filter(f"shards >= {2 * distances[0]}").selectExpr(
            "*", distance_expr
        )
        # Shards directly opposite each other on the ring would be paired twice, so keep one direction.
        left = shards.filter("2 * distance < shards OR shard < distance")
        right_aliases = {f"other_{name}": name for name in _INDEX_COLUMNS}
        right = shards.select(
            "space",
            "distance",
            *aliased_columns(shard="pmod(shard - distance, shards)", **right_aliases),
        )
        yield left.join(right.hint("merge"), ["space", "shard", "distance"]).select(
            *_INDEX_COLUMNS, *right_aliases
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


class _Shard:
    def __init__(
        self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray, links: bytes
    ):
        self.nodes = nodes
        self.copies = copies
        self.vectors = _to_scaled_vectors(vectors, len(nodes))
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.graph = HnswGraph(
            _l2_normalise(self.vectors), (unpack(links) - 1).astype(np.int32)
        )


def calibrate_beam_width(
    graph: HnswGraph, queries: np.ndarray, threshold: float, recall: float
) -> int:
    """Double the beam width until the calibration queries reach the target ``recall``, and return it.

    Most real queries have no neighbours and would pass trivially, so a sample of them is supplemented with
    synthetic probes: shard vectors rotated almost to the threshold angle. Both sets must reach the target.
    """
    rng = np.random.default_rng(0)
    targets = graph.vectors[
        rng.permutation(len(graph.vectors))[:CALIBRATION_QUERIES]
    ].astype(float)
    noise = rng.standard_normal(targets.shape)
    orthogonal = _l2_normalise(
        noise - targets * (noise * targets).sum(axis=1, keepdims=True)
    )
    angle = 0.95 * np.arccos(threshold)
    probes = _l2_normalise(np.cos(angle) * targets + np.sin(angle) * orthogonal)
    sample = np.vstack(
        [probes, queries[rng.permutation(len(queries))[:CALIBRATION_QUERIES]]]
    ).astype(np.float32)
    ground_truth = sample @ graph.vectors.T >= threshold
    n_expected = ground_truth.sum(axis=1)
    is_probe = np.arange(len(sample)) < len(probes)
    evaluation_masks = [mask & (n_expected > 0) for mask in (is_probe, ~is_probe)]

    beam_width = INITIAL_BEAM_WIDTH
    while beam_width < len(graph.vectors):
        n_found = np.zeros(len(sample))
        for rows, nodes in graph.within(
            sample, _relax_threshold(threshold), beam_width
        ):
            n_found += np.bincount(rows, ground_truth[rows, nodes], len(sample))
        if all(
            (n_found[mask] / n_expected[mask]).sum() >= recall * mask.sum()
            for mask in evaluation_masks
        ):
            break
        beam_width *= 2
    return beam_width


def _relax_threshold(threshold: float) -> float:
    """Lower the threshold so the search also traverses near misses, which often lead to more matches."""
    return 2 * threshold - 1 - _PRECISION_MARGIN


def _mark_links(
    query_shard: _Shard,
    index_shard: _Shard,
    adjacency: np.ndarray,
    threshold: float,
    recall: float,
) -> None:
    queries = query_shard.graph.vectors
    beam_width = calibrate_beam_width(index_shard.graph, queries, threshold, recall)
    for start in range(0, len(queries), BATCH_SIZE):
        for rows, nodes in index_shard.graph.within(
            queries[start : start + BATCH_SIZE], _relax_threshold(threshold), beam_width
        ):
            rows = rows + start
            dot_products = paired_dot_products(
                query_shard.vectors, rows, index_shard.vectors, nodes
            )
            is_match = (
                dot_products
                / np.sqrt(query_shard.squares[rows] * index_shard.squares[nodes])
                >= threshold
            )
            adjacency[rows[is_match], nodes[is_match]] = True


def _search_shard_pairs(
    pairs: Iterator[tuple], threshold: float, recall: float
) -> Iterator[tuple]:
    """Search each shard or shard pair, yielding per-node counts (``links``) and spanning edges (``neighbour``)."""
    for pair in pairs:
        shards = [_Shard(*index) for index in batched(pair, len(_INDEX_COLUMNS))]
        left, right = shards[0], shards[-1]
        adjacency = np.zeros((len(left.nodes), len(right.nodes)), bool)
        _mark_links(left, right, adjacency, threshold, recall)
        if right is not left:
            _mark_links(right, left, adjacency.T, threshold, recall)

        nodes, copies = np.concatenate([left.nodes, right.nodes]), np.concatenate(
            [left.copies, right.copies]
        )
        forest, link_counts = SpanningForest(nodes), np.zeros(len(nodes), np.int64)
        for rows, columns in _iter_distinct_pairs(
            adjacency, within_shard=right is left
        ):
            columns = columns + len(left.nodes)
            np.add.at(link_counts, rows, copies[columns])
            np.add.at(link_counts, columns, copies[rows])
            forest.link(rows, columns)
        yield from (
            (node, None, count)
            for node, count in zip(nodes.tolist(), link_counts.tolist())
            if count
        )
        yield from ((node, neighbour, None) for node, neighbour in forest.edges())


def _iter_distinct_pairs(
    adjacency: np.ndarray, within_shard: bool, batch_size: int = 64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(adjacency), batch_size):
        rows, columns = np.divmod(
            np.flatnonzero(adjacency[start : start + batch_size]), adjacency.shape[1]
        )
        rows += start
        if within_shard:
            is_canonical = (rows < columns) | ~adjacency[columns, rows]
            rows = rows[is_canonical]
            columns = columns[is_canonical]
        yield rows, columns
