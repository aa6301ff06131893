"""A hierarchical navigable small world (HNSW) graph (Malkov and Yashunin 2018) over one shard of unit vectors.

Inserts and queries are processed in batches that traverse the graph in lockstep, so each step takes
only a few vectorised operations. Adjacency lists are padded with -1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DEGREE = 16
BUILD_BEAM_WIDTH = 32
BATCH_SIZE = 512

_DESCENT_BEAM_WIDTH = 4
_PAIRS_PER_BATCH = 4_096


def _layer_sizes(num_nodes: int) -> list[int]:
    """Return the node count of each layer, bottom first. Each layer is a prefix of the one below."""
    sizes = [num_nodes]
    while sizes[-1] > DEGREE:
        sizes.append(sizes[-1] // DEGREE)
    return sizes


def _take_per_row(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, columns, axis=1)


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the dot product of ``left[left_idx[i]]`` and ``right[right_idx[i]]`` for every i."""
    products = np.empty(len(left_idx), left.dtype)
    for start in range(0, len(left_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_idx[batch], axis=0),
            right.take(right_idx[batch], axis=0),
        )
    return products


class HnswGraph:
    """An HNSW index over ``vectors``, which must be in random order because position determines a node's level.

    :param links: adjacency lists for all layers of a previously built graph. If omitted, the graph is built.
    """

    def __init__(self, vectors: np.ndarray, links: np.ndarray | None = None):
        self.vectors = vectors.astype(np.float32)
        sizes = _layer_sizes(len(vectors))
        shape = (sum(sizes), 2 * DEGREE)
        self.links = (
            np.full(shape, -1, np.int32) if links is None else links.reshape(shape)
        )
        self._layers = np.split(self.links, np.cumsum(sizes)[:-1])
        num_inserted = 1 if links is None else len(vectors)
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(2 * num_inserted, num_inserted + BATCH_SIZE, len(vectors)),
            )
            self._insert(batch)
            num_inserted += len(batch)

    def within(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct (query, node) index pairs with similarity at least ``threshold``, in bounded batches.

        Beam search locates each query's neighbourhood. Every link from a node in range is then followed,
        so ``beam_width`` does not cap the number of results. A beam as wide as the shard gives exact results.
        """
        queries = queries.astype(np.float32)
        base_layer = self._layers[0]
        if beam_width >= len(base_layer):
            rows, nodes = np.nonzero(queries @ self.vectors.T >= threshold)
        else:
            nearest = np.zeros((len(queries), 1), np.int32)
            for layer in self._layers[:0:-1]:
                nearest, _ = self._search(layer, queries, nearest, _DESCENT_BEAM_WIDTH)
            nearest, similarity = self._search(base_layer, queries, nearest, beam_width)
            rows, columns = np.nonzero(similarity >= threshold)
            nodes = nearest[rows, columns]

        visited = self._nothing_seen(queries, base_layer)
        visited[rows, nodes] = True
        frontier = [(rows, nodes)]
        while frontier:
            rows, nodes = frontier.pop()
            if len(rows) > _PAIRS_PER_BATCH:
                frontier += zip(np.array_split(rows, 2), np.array_split(nodes, 2))
            elif len(rows):
                yield rows, nodes
                pairs, columns = np.nonzero(~visited[rows[:, None], base_layer[nodes]])
                pair_keys = np.unique(
                    rows[pairs] * len(base_layer) + base_layer[nodes[pairs], columns]
                )
                rows, nodes = np.divmod(pair_keys, len(base_layer))
                visited[rows, nodes] = True
                in_range = (
                    paired_dot_products(queries, rows, self.vectors, nodes) >= threshold
                )
                frontier.append((rows[in_range], nodes[in_range]))

    @staticmethod
    def _nothing_seen(queries: np.ndarray, layer: np.ndarray) -> np.ndarray:
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        return visited

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        candidates: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search from ``candidates`` and return each query's nearest nodes and similarities."""
        visited = self._nothing_seen(queries, layer)
        rows = np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), -1, np.int32)
        similarity = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        while len(rows):
            unvisited = ~visited[rows[:, None], candidates]
            query_idx = np.repeat(rows, unvisited.sum(axis=1))
            node_idx = candidates[unvisited]
            visited[query_idx, node_idx] = True
            scores = np.full(candidates.shape, -np.inf, np.float32)
            scores[unvisited] = paired_dot_products(
                queries, query_idx, self.vectors, node_idx
            )

            merged = np.hstack([similarity[rows], scores])
            top_k = (
                np.argpartition(merged, -beam_width, axis=1)[:, -beam_width:]
                + merged.shape[1] * np.arange(len(rows))[:, None]
            )
            similarity[rows] = merged.take(top_k)
            nodes[rows] = np.hstack(
                [nodes[rows], np.where(unvisited, candidates, -1)]
            ).take(top_k)
            unexpanded[rows] = np.hstack([unexpanded[rows], unvisited]).take(top_k)

            rows = rows[unexpanded[rows].any(axis=1)]
            closest = np.where(unexpanded[rows], similarity[rows], -np.inf).argmax(
                axis=1
            )
            unexpanded[rows, closest] = False
            candidates = layer[nodes[rows, closest]]
        return nodes, similarity

    def _insert(self, batch: np.ndarray) -> None:
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in self._layers[::-1]:
            new_nodes = batch[batch < len(layer)]
            beam_width = BUILD_BEAM_WIDTH if len(new_nodes) else _DESCENT_BEAM_WIDTH
            nearest, _ = self._search(layer, self.vectors[batch], nearest, beam_width)
            if len(new_nodes):
                # Nodes in the same batch are not reachable through the graph yet, so compare them directly.
                similarity = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                np.fill_diagonal(similarity, -np.inf)
                peers = new_nodes[
                    np.argsort(-similarity, axis=1)[
                        :, : min(DEGREE, len(new_nodes) - 1)
                    ]
                ]
                layer[new_nodes, :DEGREE] = self._diverse(
                    new_nodes, np.hstack([nearest[: len(new_nodes)], peers]), DEGREE
                )
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        sources = np.repeat(new_nodes, DEGREE)
        targets = layer[new_nodes, :DEGREE].ravel()
        missing = (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
        sources = sources[missing]
        targets = targets[missing]
        closest_first = np.lexsort(
            (
                -paired_dot_products(self.vectors, sources, self.vectors, targets),
                targets,
            )
        )
        sources = sources[closest_first]
        targets = targets[closest_first]
        updated_nodes, group_starts, rows = np.unique(
            targets, return_index=True, return_inverse=True
        )
        columns = np.arange(len(targets)) - group_starts[rows]
        within_limit = columns < DEGREE
        reverse_links = np.full((len(updated_nodes), DEGREE), -1, np.int32)
        reverse_links[rows[within_limit], columns[within_limit]] = sources[within_limit]

        merged_links = -np.sort(
            -np.hstack([layer[updated_nodes], reverse_links]), axis=1
        )
        layer[updated_nodes] = merged_links[:, : 2 * DEGREE]
        rows_to_prune = np.flatnonzero(merged_links[:, 2 * DEGREE] >= 0)
        for start in range(0, len(rows_to_prune), BATCH_SIZE):
            batch = rows_to_prune[start : start + BATCH_SIZE]
            layer[updated_nodes[batch]] = self._diverse(
                updated_nodes[batch], merged_links[batch], 2 * DEGREE
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, preferring those closer to the node than to any already selected.

        Without this heuristic, a cluster of near-duplicates would link only to itself and trap every search.
        """
        similarity = (self.vectors[candidates] @ self.vectors[nodes, :, None])[:, :, 0]
        similarity[candidates < 0] = -np.inf
        order = np.argsort(-similarity, axis=1)
        candidates = _take_per_row(candidates, order)
        similarity = _take_per_row(similarity, order)
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > similarity[:, None, :]
        )
        selected = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                selected[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        return _take_per_row(
            candidates, np.argsort(~selected, axis=1, kind="stable")[:, :max_neighbours]
        )
