"""SimHash near-duplicate detection using exact, tiled comparison of fingerprints.

A tile holds fingerprints with the same popcount. Two tiles are compared pairwise by Hamming distance (XOR
and popcount), unless their popcounts differ by more than the radius, in which case no pair can match.

That alone would be quadratic in the corpus size, so fingerprints are first bucketed into cells by their
value under a bit mask, and each cell is split into tiles. Several masks are used, so that every pair within
the radius shares at least one cell. The masks have just enough bits to keep the cell size constant. They
affect only performance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit
from xxhash import xxh64_intdigest

from hearthledger.functions.expressions import aliased_columns
from hearthledger.llm.groups import SpanningForest, find_group_representatives
from hearthledger.llm.tasks import (
    TEXT_BYTES,
    TEXT_KEY,
    split_text_blocks,
    map_records,
    apply_row_udf,
)
from hearthledger.operators.joins import skew_safe_join
from hearthledger.sources.scratch import stage

TILE_SIZE = 2_048
CELL_SIZE = 16_384

_SEED = 42
_MAX_MATCHING_BLOCKS = 4
# Number of tile rows compared at a time, small enough for the XOR results to fit in the CPU cache.
_STRIP_ROWS = 32
# Identifies a row and sorts by id, nulls last.
_MEMBER_STRUCT = f"struct(isnull(doc_id) AS unnamed, doc_id, {TEXT_KEY} AS text_key)"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = TILE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and the group's ``component_id`` for each row of ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``radius``, and each connected component is
    identified by its smallest id. Null, empty and blank texts have fingerprint zero and are linked as usual.
    Duplicate rows each get an output row. ``component_id`` is null only if all ids in the group are null.
    A bit set in exactly half of the shingle hashes is zero. Long texts are not truncated, empty input
    produces empty output, and extra columns are ignored.
    """
    fingerprints, representatives = _fingerprint_and_group(
        docs, shingle_words, radius, tile_size, cell_size
    )
    grouped = skew_safe_join(
        fingerprints.select("member.doc_id", "node"),
        representatives.select("node", "leader"),
        "node",
    )
    return grouped.select(
        "doc_id", *aliased_columns(fingerprint="node", component_id="leader.doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all columns unchanged."""
    _, representatives = _fingerprint_and_group(
        docs, shingle_words, radius, TILE_SIZE, CELL_SIZE
    )
    # A single flat key lets the deduplication and the join share one shuffle of the texts.
    row_key = aliased_columns(
        row_key="concat(leader.text_key, binary(coalesce(string(leader.doc_id), '')))"
    )
    deduplicated = (
        docs.select(*aliased_columns(leader=_MEMBER_STRUCT, row="struct(*)"))
        .select(*row_key, "row")
        .dropDuplicates(["row_key"])
    )
    return deduplicated.join(
        representatives.select(*row_key).distinct(), "row_key"
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed 64-bit integer. A bit is set if it is set in over half of the shingle hashes."""
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        shingle_count += len(hashes)
    return (
        np.packbits(2 * bit_counts > shingle_count, bitorder="little")
        .view("<i8")
        .item()
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of ``shingle_words`` words, block by block. A text with fewer words is a single shingle."""
    words, has_full_shingle = [], False
    for block in split_text_blocks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + block.lower().split()
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_full_shingle:
        yield [b" ".join(words)]


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    if shingle_words < 1 or not 0 <= radius <= 64:
        raise ValueError("shingle_words must be positive and radius between 0 and 64")
    node_column = apply_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint", TEXT_BYTES
    ).alias("node")
    fingerprints = stage(
        docs.select(node_column, *aliased_columns(member=_MEMBER_STRUCT))
    )
    nodes = stage(
        fingerprints.groupBy("node").agg(*aliased_columns(member="min(member)"))
    )
    return fingerprints, find_group_representatives(
        nodes, find_connecting_edges(nodes, radius, tile_size, cell_size)
    )


def build_cell_masks(fingerprint_count: int, radius: int, cell_size: int) -> list[int]:
    """Build masks that bucket fingerprints into cells of about ``cell_size`` without missing a pair within ``radius``.

    Given ``radius + k`` disjoint blocks of bits, such a pair matches on at least ``k``. Each combination of
    ``k`` blocks is a mask. More blocks give smaller cells but more masks, so ``k`` minimises the estimated
    comparisons per fingerprint. For few fingerprints or a large radius it is zero, giving a single cell.
    """
    required_bits = math.ceil(math.log2(max(fingerprint_count / cell_size, 1)))
    widths = [
        0,
        *(
            min(math.ceil(required_bits / k), 63 // (radius + k))
            for k in range(1, _MAX_MATCHING_BLOCKS + 1)
        ),
    ]
    costs = [
        math.comb(radius + k, k) * (cell_size + (fingerprint_count >> k * width))
        for k, width in enumerate(widths)
    ]
    matching_blocks = costs.index(min(costs))
    width = widths[matching_blocks]
    block_masks = [
        ((1 << width) - 1) << (width * block)
        for block in range(radius + matching_blocks)
    ]
    return [
        sum(combination) for combination in combinations(block_masks, matching_blocks)
    ]


def find_connecting_edges(
    nodes: DataFrame, radius: int, tile_size: int, cell_size: int
) -> DataFrame:
    """Find edges over the distinct ``node`` fingerprints with the same connected components as all pairs within ``radius``.

    An oversized cell is split into more tiles, whose pairs are distributed across all tasks. Each tile pair
    emits at most one edge per fingerprint, regardless of how many fingerprints match.
    """
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in build_cell_masks(nodes.count(), radius, cell_size)
        )
    )
    bucket_keys = ["mask", "cell", "set_bits"]
    bucketed = nodes.select("node", explode(masks).alias("mask"))
    bucketed = bucketed.select(
        "*", *aliased_columns(cell="node & mask", set_bits="bit_count(node)")
    )
    tile_counts = bucketed.groupBy(*bucket_keys).agg(
        *aliased_columns(tile_count=f"ceil(count(*) / {tile_size})")
    )
    tiles = stage(
        skew_safe_join(bucketed, tile_counts, bucket_keys)
        .groupBy(
            *bucket_keys, *aliased_columns(tile="pmod(xxhash64(node), tile_count)")
        )
        .agg(*aliased_columns(prints="collect_list(node)"))
    )

    left_tiles = tiles.selectExpr(
        "*", f"explode(sequence(set_bits, set_bits + {radius})) AS other_bits"
    )
    right_tiles = tiles.toDF("mask", "cell", "other_bits", "other_tile", "other_prints")
    pairs = left_tiles.join(right_tiles, ["mask", "cell", "other_bits"]).filter(
        "set_bits < other_bits OR tile <= other_tile"
    )
    repartitioned = pairs.repartition(
        *bucket_keys, "tile", "other_bits", "other_tile"
    ).select("prints", "other_prints")
    return map_records(
        repartitioned,
        partial(_compare_tiles, radius=radius),
        "node bigint, neighbour bigint",
    )


def _compare_tiles(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]], radius: int
) -> Iterator[tuple[int, int]]:
    for left, right in pairs:
        forest = SpanningForest(np.concatenate([left, right]))
        for offset in range(0, len(left), _STRIP_ROWS):
            differences = left[offset : offset + _STRIP_ROWS, None] ^ right
            distances = np.bitwise_count(differences.view(np.uint64))
            if distances.min() <= radius:
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= radius), len(right)
                )
                forest.link(offset + rows, len(left) + columns)
        yield from forest.edges()
