import math
from itertools import combinations

import numpy as np
import pytest

from hearthledger.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    calibrate_beam_width,
    find_near_duplicate_vectors,
    iter_shard_pair_batches,
)
from hearthledger.llm.hnsw import HnswGraph
from hearthledger.llm.jobs import near_duplicate_embeddings
from tests.llm.corpus import (
    reference_connected_components,
    table,
    sort_rows,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors():
    """Return random vectors, duplicates, pairs above and below the threshold, a chain, and a dense cluster (a third of the data)."""
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((900, 32)))
    neighbors = base[:300] + rng.uniform(0.1, 0.25, (300, 1)) * l2_normalize(
        rng.standard_normal((300, 32))
    )
    cluster = base[300] + 0.12 * l2_normalize(rng.standard_normal((650, 32)))
    chain = [
        math.cos(0.15 * step) * base[301] + math.sin(0.15 * step) * base[302]
        for step in range(12)
    ]
    return np.vstack(
        [base, neighbors, cluster, chain, base[290:310], 3 * base[:9]]
    ).astype(np.float32)


@pytest.mark.parametrize("shard_size", [8_192, 500])
def test_links_have_high_recall_and_no_false_positives(spark, vectors, shard_size):
    labels = np.arange(len(vectors)) % 10 // 9
    normalized = l2_normalize(vectors.astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    embeddings_df = table(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        EMBEDDING_SCHEMA,
    )
    result = (
        find_near_duplicate_vectors(embeddings_df, shard_size=shard_size)
        .orderBy("vec_id")
        .collect()
    )

    actual = np.array([row.n_links for row in result])
    expected = adjacency.sum(axis=1)
    assert (actual <= expected).all() and np.mean(
        actual[expected > 0] / expected[expected > 0]
    ) >= 0.995
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert all(components[row.component_id] == components[row.vec_id] for row in result)
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in result]) >= 0.995
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)


def test_batches_cover_each_shard_pair_once_with_bounded_size(spark):
    shard_counts = {0: 1, 1: 2, 2: 5, 3: 8}
    rows = [
        (space, count, shard, [10 * space + shard])
        for space, count in shard_counts.items()
        for shard in range(count)
    ]
    indexes_df = table(
        spark, rows, "space bigint, shards bigint, shard bigint, nodes array<bigint>"
    )
    indexes_df = indexes_df.selectExpr("*", "0 AS copies", "0 AS vectors", "0 AS links")
    batches = [batch_df.collect() for batch_df in iter_shard_pair_batches(indexes_df)]
    actual_pairs = [
        tuple(sorted(pair.nodes + pair.other_nodes))
        for batch in batches
        for pair in batch
    ]
    nodes_per_space = [
        range(10 * space, 10 * space + count) for space, count in shard_counts.items()
    ]
    assert sorted(actual_pairs) == [
        pair for nodes in nodes_per_space for pair in combinations(nodes, 2)
    ]
    assert max(map(len, batches)) < len(rows) + spark.sparkContext.defaultParallelism


def test_batch_compaction_preserves_chain_and_heavily_duplicated_vector(
    spark, monkeypatch
):
    monkeypatch.setattr("hearthledger.llm.embedding_dedup._WAVES_AT_ONCE", 2)
    chain = [[math.cos(0.15 * step), math.sin(0.15 * step)] for step in range(24)]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(chain + chain[-1:] * 100)
    ]
    embeddings_df = table(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).repartition(5)
    link_counts = [1, *[2] * 21, 102, *[101] * 101]
    expected = [
        (vec_id, count, 0, vec_id == 0) for vec_id, count in enumerate(link_counts)
    ]
    assert sort_rows(
        find_near_duplicate_vectors(embeddings_df, shard_size=3)
    ) == sort_rows(expected)


def test_beam_width_increases_until_recall_target_is_met(vectors):
    graph = HnswGraph(l2_normalize(np.random.default_rng(2).permutation(vectors)))
    baseline_width = calibrate_beam_width(graph, graph.vectors, 0.98, 0.98)
    pruned_links = np.where(np.arange(graph.links.shape[1]) < 3, graph.links, -1)
    assert (
        INITIAL_BEAM_WIDTH
        <= baseline_width
        <= 64
        < calibrate_beam_width(
            HnswGraph(graph.vectors, pruned_links), graph.vectors, 0.98, 0.98
        )
    )

    edgeless_graph = HnswGraph(graph.vectors, np.full_like(graph.links, -1))
    beam_width = calibrate_beam_width(edgeless_graph, graph.vectors, 0.98, 0.98)
    n_matches = sum(
        len(rows)
        for rows, _ in edgeless_graph.within(graph.vectors[:50], 0.98, beam_width)
    )
    assert n_matches == (graph.vectors[:50] @ graph.vectors.T >= 0.98).sum()


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [
        *((100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 0.0], None),
        (25, [2.0], 1),
    ]
    singletons += [
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
        (24, [-1.0, 0.0], 1),
    ]
    duplicates = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (2, [3e38, 1e37], 1),
        (None, [1e-40, 0.0], 1),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, singletons + duplicates, EMBEDDING_SCHEMA),
        "node",
        "vector_key",
        "n_links",
        "kept",
    )
    expected = [
        *((row[0], 0, row[0], True) for row in singletons),
        *((row[0], 3, 2, row[0] == 2) for row in duplicates),
    ]
    assert sort_rows(find_near_duplicate_vectors(embeddings_df)) == sort_rows(expected)
    assert find_near_duplicate_vectors(table(spark, [], EMBEDDING_SCHEMA)).isEmpty()


def test_job_returns_every_vector(spark, sample_dir):
    result_df = near_duplicate_embeddings(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert (
        result_df.count()
        == spark.read.parquet(f"{sample_dir}/embeddings.parquet").count()
    )
