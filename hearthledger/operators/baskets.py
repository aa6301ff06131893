"""Item co-occurrence counts and item recommendations for baskets.

Both are computed as products with the basket-item incidence matrix, so the item pairs within a basket
are never enumerated, regardless of its size. The work is partitioned along two axes: baskets into shards
with a bounded row count, and result columns into tiles with a bounded cell count. Each task multiplies
one shard for one tile. Up to about 2,000 items fit in a single tile, so no row is replicated.
Recommendation weights are broadcast to each executor once, one size-checked tile at a time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, GroupedData

from hearthledger.functions.expressions import aliased_columns
from hearthledger.operators.joins import skew_safe_join
from hearthledger.sources.scratch import stage

# Pickle the helpers shared by tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK = 1_000_000
CELLS_PER_TASK = 4_000_000

_BASKETS_PER_MATRIX = 1_024
# Sum probabilities in fixed point (whole millionths), so scores do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def _iter_incidence_matrices(
    baskets: np.ndarray, items: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunk integer-encoded baskets and yield each chunk's first basket code, item codes and 0/1 incidence matrix."""
    order = np.argsort(baskets)
    baskets, items = baskets[order], items[order]
    for offset in range(0, baskets[-1] + 1, _BASKETS_PER_MATRIX):
        chunk = slice(*np.searchsorted(baskets, [offset, offset + _BASKETS_PER_MATRIX]))
        chunk_items, col_idx = np.unique(items[chunk], return_inverse=True)
        matrix = np.zeros(
            (baskets[chunk][-1] - offset + 1, len(chunk_items)), np.float32
        )
        matrix[baskets[chunk] - offset, col_idx] = 1
        yield offset, chunk_items, matrix


def _compute_item_weights(pairs: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the matrix of P(item_b | item_a) in millionths and each ``item_b``'s basket count, most popular first."""
    candidates = pairs[pairs["item_a"] == pairs["item_b"]].sort_values(
        ["baskets_b", "item_b"], ascending=[False, True]
    )
    weighted_pairs = pairs.assign(
        weight=np.rint(_FIXED_POINT_SCALE * pairs["baskets_both"] / pairs["baskets_a"])
    )
    weights = weighted_pairs.pivot(index="item_a", columns="item_b", values="weight")[
        candidates["item_b"]
    ]
    return weights.fillna(0), candidates["baskets_b"].to_numpy()


def _rebatch_by_basket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Realign batch boundaries so that no basket spans two batches. The input must be sorted by basket."""
    carryover = None
    for batch in filter(len, batches):
        rows = pd.concat([carryover, batch], ignore_index=True)
        is_last_basket = rows["basket"] == rows["basket"].iloc[-1]
        carryover = rows[is_last_basket]
        if not is_last_basket.all():
            yield rows[~is_last_basket]
    if carryover is not None:
        yield carryover


def _make_tile_scorer(
    tile: Broadcast, count: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a ``mapInPandas`` function that selects each basket's top ``count`` items in a tile, batch by batch."""

    def score_batch(rows: pd.DataFrame) -> pd.DataFrame:
        tile_weights, popularity = tile.value
        basket_codes, basket_names = pd.factorize(rows["basket"])
        item_codes, item_names = pd.factorize(rows["item"])
        weights = tile_weights.reindex(item_names, fill_value=0).to_numpy(copy=True)
        candidates = tile_weights.columns
        if candidates.empty:
            return pd.DataFrame()
        # A large negative self-weight excludes items that are already in the basket.
        self_idx = candidates.get_indexer(item_names)
        weights[self_idx >= 0, self_idx[self_idx >= 0]] = -_FIXED_POINT_SCALE * (
            len(item_names) + 1
        )

        top_items = []
        for offset, chunk_items, matrix in _iter_incidence_matrices(
            basket_codes, item_codes
        ):
            scores = (
                matrix
                @ weights[chunk_items]
                / matrix.sum(axis=1, keepdims=True)
                / _FIXED_POINT_SCALE
            )
            row_idx = np.arange(len(scores))
            for _ in range(count):
                best_idx = scores.argmax(axis=1)
                top_items.append(
                    (offset + row_idx, best_idx, scores[row_idx, best_idx])
                )
                scores[row_idx, best_idx] = -1
        basket_idx, item_idx, top_scores = map(np.concatenate, zip(*top_items))
        columns = {
            "basket": basket_names[basket_idx],
            "item": candidates[item_idx],
            "popularity": popularity[item_idx],
        }
        return pd.DataFrame({**columns, "score": top_scores})[top_scores >= 0]

    return lambda batches: filter(len, map(score_batch, _rebatch_by_basket(batches)))


class Baskets:
    """Distinct (basket, item) pairs from two non-null string columns, staged and counted to size tasks."""

    def __init__(
        self,
        rows: DataFrame,
        basket: str,
        item: str,
        rows_per_task: int = ROWS_PER_TASK,
        cells_per_task: int = CELLS_PER_TASK,
    ):
        self.rows = stage(
            rows.select(*aliased_columns(basket=basket, item=item)).distinct()
        )
        stats_df = self.rows.selectExpr(
            "count(*)", "count(DISTINCT basket)", "count(DISTINCT item)"
        )
        row_count, self.basket_count, item_count = stats_df.first()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._shards = max(math.ceil(row_count / rows_per_task), parallelism)
        self._tiles = max(math.ceil(item_count**2 / cells_per_task), 1)
        self._cells_per_task = cells_per_task

    def pair_counts(self) -> DataFrame:
        """Return one row per co-occurring pair (``item_a`` < ``item_b``), with per-item and joint basket counts."""
        return self._with_item_counts(self._together(both_ways=False))

    def suggestions(self, count: int) -> DataFrame:
        """Recommend the top ``count`` items not already in each basket, with ``choice_no`` and ``score``.

        A candidate's score is the conditional probability P(candidate | item) across all baskets, averaged
        over the items in this basket. Ties are broken by popularity descending, then by item ascending.
        """
        pairs = stage(self._with_item_counts(self._together(both_ways=True)))
        sharded_df = self.rows.repartition(self._shards, "basket").sortWithinPartitions(
            "basket"
        )
        schema = "basket string, item string, popularity bigint, score double"
        broadcast = self.rows.sparkSession.sparkContext.broadcast
        scorers = (
            _make_tile_scorer(broadcast(_compute_item_weights(tile)), count)
            for tile in self._tiles_of_checked_size(pairs)
        )
        candidates_df = reduce(
            DataFrame.unionByName,
            (sharded_df.mapInPandas(scorer, schema) for scorer in scorers),
        )
        rank_expr = "row_number() OVER (PARTITION BY basket ORDER BY score DESC, popularity DESC, item)"
        ranked_df = candidates_df.select(
            "basket", *aliased_columns(choice_no=rank_expr), "item", "score"
        )
        return ranked_df.where(f"choice_no <= {count}")

    def _tiles_of_checked_size(self, pairs: DataFrame) -> Iterator[pd.DataFrame]:
        """Collect the pairs one ``item_b`` hash tile at a time, first splitting any oversized tile in two."""
        pending = [(tile_id, self._tiles) for tile_id in range(self._tiles)]
        while pending:
            tile_id, num_tiles = pending.pop()
            tile_df = pairs.where(f"pmod(xxhash64(item_b), {num_tiles}) = {tile_id}")
            item_count, candidate_count = tile_df.selectExpr(
                "count(DISTINCT item_a)", "count(DISTINCT item_b)"
            ).first()
            if (
                item_count * candidate_count <= self._cells_per_task
                or candidate_count == 1
            ):
                yield tile_df.toArrow().to_pandas()
            else:
                pending += [
                    (tile_id, 2 * num_tiles),
                    (tile_id + num_tiles, 2 * num_tiles),
                ]

    def _sharded(self) -> DataFrame:
        return self.rows.select(
            "*", *aliased_columns(shard=f"pmod(xxhash64(basket), {self._shards})")
        )

    def _tasks(self) -> GroupedData:
        replicated_df = self._sharded().selectExpr(
            "*", f"explode(sequence(0, {self._tiles - 1})) AS tile"
        )
        flagged_df = replicated_df.select(
            "*", *aliased_columns(in_tile=f"tile = pmod(xxhash64(item), {self._tiles})")
        )
        # An explicit partition count stops AQE from coalescing partitions that are small but slow to process.
        return flagged_df.repartition(
            self._shards * self._tiles, "shard", "tile"
        ).groupBy("shard", "tile")

    def _together(self, both_ways: bool) -> DataFrame:
        """Count baskets per pair with ``item_a`` < ``item_b``; ``both_ways`` adds reversed pairs and self-pairs."""

        def count_cooccurrences(rows: pd.DataFrame) -> pd.DataFrame:
            item_codes, item_names = pd.factorize(rows["item"], sort=True)
            tile_items = np.unique(item_codes[rows["in_tile"]])
            counts = np.zeros((len(item_names), len(tile_items)), np.int64)
            for _, chunk_items, matrix in _iter_incidence_matrices(
                pd.factorize(rows["basket"])[0], item_codes
            ):
                _, matrix_idx, tile_idx = np.intersect1d(
                    chunk_items, tile_items, assume_unique=True, return_indices=True
                )
                counts[np.ix_(chunk_items, tile_idx)] += (
                    matrix.T @ matrix[:, matrix_idx]
                ).astype(np.int64)
            if not both_ways:
                counts[np.arange(len(item_names))[:, None] >= tile_items] = 0
            a, b = np.nonzero(counts)
            return pd.DataFrame(
                {
                    "item_a": item_names[a],
                    "item_b": item_names[tile_items[b]],
                    "baskets_both": counts[a, b],
                }
            )

        shard_counts_df = self._tasks().applyInPandas(
            count_cooccurrences, "item_a string, item_b string, baskets_both bigint"
        )
        return shard_counts_df.groupBy("item_a", "item_b").agg(
            *aliased_columns(baskets_both="sum(baskets_both)")
        )

    def _with_item_counts(self, pairs: DataFrame) -> DataFrame:
        item_counts_df = self.rows.groupBy("item").agg(
            *aliased_columns(baskets="count(*)")
        )
        for side in ("a", "b"):
            pairs = skew_safe_join(
                pairs,
                item_counts_df.toDF(f"item_{side}", f"baskets_{side}"),
                f"item_{side}",
            )
        return pairs
