"""Sharding on a consistent-hash ring with virtual nodes and bounded loads (Mirrokni et al. 2018).

Each shard owns many points on a ring of 64-bit hashes, and a key maps to the next point clockwise.
If that point's shard is full, the key overflows to subsequent points until it reaches a shard with spare
capacity. No shard exceeds its capacity, and changing the number of shards reassigns few keys.

All keys in an arc (the range between two points) follow the same probe sequence, so overflow is computed
from one row count per arc. The sizes of the ring and the resulting assignment plan are bounded by
``MAX_RING_POINTS``, and both are joined to the input only through broadcast joins.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, from_json, inline, lit, xxhash64

from hearthledger.functions.expressions import aliased_columns
from hearthledger.operators.running import add_range_buckets, add_running_totals

VIRTUAL_NODES = 256
MAX_RING_POINTS = 500_000

_RUNS_TYPE = "array<struct<arc: int, first_rank: bigint, rows: bigint, shard: int, first_slot: bigint, hops: int>>"


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = VIRTUAL_NODES,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard``, ``slot`` (a contiguous index within the shard) and ``hops`` (ring points skipped as full).

    Existing columns with these names are replaced. Each row is assigned exactly once, and null is a valid
    key. Rows with the same key, including duplicates, are ordered by a content hash and overflow like any
    other rows, so even a heavily skewed key is distributed evenly.
    Load is measured in rows, regardless of their size. Empty input produces empty output.

    :param slack: the fraction by which a shard may exceed the mean row count. With no slack, counts
        differ by at most one; with more, fewer keys overflow from their initial shard.
    """
    if (
        num_shards < 1
        or virtual_nodes < 1
        or num_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"the ring needs between 1 and {MAX_RING_POINTS} points, and slack may not be negative"
        )
    spark = df.sparkSession
    ring = _build_hash_ring(spark, num_shards, virtual_nodes)
    hashed = df.select(
        xxhash64(key).alias("position"), *aliased_columns(row="struct(*)")
    )
    hashed = hashed.select("*", *aliased_columns(content="xxhash64(string(row))"))
    # The id breaks ties between duplicate rows. Sorting first makes it deterministic across task retries.
    hashed = hashed.sortWithinPartitions("content").select(
        "*", *aliased_columns(copy="monotonically_increasing_id()")
    )
    order_columns = ["position", "content", "copy"]
    bucketed = add_range_buckets(
        _with_arcs(hashed, ring, num_shards * virtual_nodes), ["arc", *order_columns]
    )

    arc_counts = bucketed.groupBy("arc").agg(*aliased_columns(keys="count(*)"))
    arcs = sorted(
        ring.join(arc_counts, "arc", "left")
        .selectExpr("arc", "shard", "coalesce(keys, 0)")
        .collect()
    )
    _, arc_shards, arc_sizes = zip(*arcs)
    plan_json = json.dumps(
        list(
            assign_arc_runs(
                arc_shards,
                arc_sizes,
                compute_shard_capacities(sum(arc_sizes), num_shards, slack),
            )
        )
    )
    runs = spark.range(1).select(inline(from_json(lit(plan_json), _RUNS_TYPE)))

    ranked = add_running_totals(
        bucketed, ["arc"], order_columns, "_range", {"rank": "1"}
    )
    assigned = ranked.join(broadcast(runs), "arc").filter(
        "rank BETWEEN first_rank AND first_rank + rows - 1"
    )
    row = col("row")
    for name, expression in {
        "shard": "shard",
        "slot": "first_slot + rank - first_rank",
        "hops": "hops",
    }.items():
        row = row.withField(name, expr(expression))
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard to a new directory. A shard's files, sorted by name, are in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def compute_shard_capacities(
    row_count: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * row_count / num_shards)] * num_shards
    base_capacity, remainder = divmod(row_count, num_shards)
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def assign_arc_runs(
    arc_shards: Sequence[int], arc_sizes: Sequence[int], capacities: Sequence[int]
) -> Iterator[dict[str, int]]:
    """Assign runs of consecutive ranks in each arc to shards. All keys probe one point before any probes the next.

    Each run either exhausts an arc or fills a shard, so there are at most as many runs as arcs plus shards.
    """
    loads = [0] * len(capacities)
    pending, hops = {arc: size for arc, size in enumerate(arc_sizes) if size}, 0
    while pending:
        for arc, remaining in pending.items():
            shard = arc_shards[(arc + hops) % len(arc_shards)]
            if run_size := min(remaining, capacities[shard] - loads[shard]):
                run = {
                    "arc": arc,
                    "first_rank": arc_sizes[arc] - remaining + 1,
                    "rows": run_size,
                }
                yield {**run, "shard": shard, "first_slot": loads[shard], "hops": hops}
                loads[shard] += run_size
                pending[arc] -= run_size
        pending, hops = {
            arc: remaining for arc, remaining in pending.items() if remaining
        }, hops + 1


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> DataFrame:
    """Build the ring with one ``arc`` per ``point``, numbered clockwise. A shard's points are independent of other shards."""
    nodes = spark.range(num_shards * virtual_nodes, numPartitions=1)
    nodes = nodes.select(
        *aliased_columns(
            shard=f"int(id DIV {virtual_nodes})", replica=f"id % {virtual_nodes}"
        )
    )
    points = nodes.select(
        "shard", *aliased_columns(point="xxhash64('ring', shard, replica)")
    )
    over_clause = "OVER (ORDER BY point, shard)"
    neighbours = aliased_columns(
        previous=f"lag(point) {over_clause}", following=f"lead(point) {over_clause}"
    )
    return points.select(
        "*", *neighbours, *aliased_columns(arc=f"row_number() {over_clause} - 1")
    )


def _with_arcs(hashed: DataFrame, ring: DataFrame, point_count: int) -> DataFrame:
    """Look up the arc of each ``position`` by joining on its leading bits, which leaves about two candidate arcs."""
    min_long = f"{-(2**63)}L"
    max_long = f"{2**63 - 1}L"
    arc_ranges = ring.selectExpr(
        "arc", f"coalesce(previous + 1, {min_long}) AS low", "point AS high"
    )
    wraparound = ring.filter("following IS NULL").selectExpr(
        "0 AS arc", "try_add(point, 1) AS low", f"{max_long} AS high"
    )
    shift = 64 - point_count.bit_length()
    sectors = arc_ranges.unionByName(wraparound).selectExpr(
        "*",
        f"explode(sequence(shiftright(low, {shift}), shiftright(high, {shift}))) AS sector",
    )
    candidates = hashed.select(
        "*", *aliased_columns(sector=f"shiftright(position, {shift})")
    ).join(broadcast(sectors), "sector")
    return candidates.filter("position BETWEEN low AND high").select(
        *hashed.columns, "arc"
    )
