"""Priority-ordered assignment of candidates to representatives under a capacity limit."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from hearthledger.functions.expressions import aliased_columns
from hearthledger.operators.joins import skew_safe_join
from hearthledger.sources.scratch import stage

PRIORITIES_PER_BLOCK = 65_536

# Bucket size for the range join: a candidate is compared only with offers open in its priority bucket (``run``).
_PRIORITIES_PER_RUN = 256
# Each candidate uses its territory's preference list and the null-territory fallback list.
_EXPLODE_TERRITORY_LISTS = (
    "explode(array_distinct(array(territory, NULL))) AS territory"
)


def allocate_in_order(
    candidates: DataFrame, holdings: DataFrame, block_size: int = PRIORITIES_PER_BLOCK
) -> DataFrame:
    """Assign each candidate to the available representative with the most households in its territory.

    Capacity is the total of holdings and candidates divided by the number of representatives, rounded up,
    so every candidate fits. Ties go to the lowest ``staff_id``. The result is equivalent to sequential
    greedy assignment. Each representative has a cutoff, the last priority it admits, and all candidates
    are matched in parallel to the best representative that admits them. Cutoffs depend on earlier ones,
    so they are computed in order: one iteration per priority block, however many representatives fill up in it.

    :param candidates: ``household_id``, ``territory`` and a consecutive ``priority`` starting at 1.
    :param holdings: one row per already assigned household, with ``staff_id`` and ``territory``.
    :param block_size: maximum number of consecutive priorities processed by one task.
    """
    block_cols = aliased_columns(block=f"priority DIV {block_size}")
    candidates = stage(
        candidates.select("household_id", "priority", "territory", *block_cols)
    )
    experience = stage(
        holdings.groupBy("staff_id", "territory").agg(
            *aliased_columns(experience="count(*)")
        )
    )
    candidate_count = candidates.count()
    holding_count, staff_count = experience.selectExpr(
        "sum(experience)", "count(DISTINCT staff_id)"
    ).first()
    if not candidate_count or not staff_count:
        return candidates.select(
            "household_id",
            "priority",
            *aliased_columns(staff_id="string(NULL)", experience="bigint(NULL)"),
        )

    capacity = (holding_count + candidate_count + staff_count - 1) // staff_count
    initial_cols = aliased_columns(
        room=f"{capacity} - sum(experience)", cutoff=f"{candidate_count}L"
    )
    cutoffs = stage(
        experience.groupBy("staff_id").agg(*initial_cols).filter("room > 0")
    )
    for block_id in range(candidate_count // block_size + 1):
        block_candidates = candidates.filter(f"block = {block_id}").select(
            "block", "priority", "territory"
        )
        preferences = _prune_preferences(
            _build_preferences(experience, cutoffs.filter("room > 0")),
            block_candidates,
            block_size,
        )
        updated_cols = aliased_columns(
            room="coalesce(room_left, room)",
            cutoff="if(room_left = 0, last_admitted, cutoff)",
        )
        cutoffs = stage(
            cutoffs.join(
                _compute_admission_cutoffs(block_candidates, preferences),
                "staff_id",
                "left",
            ).select("staff_id", *updated_cols)
        )
    return _match_candidates(
        candidates, _build_offers(_build_preferences(experience, cutoffs))
    )


def _build_preferences(experience: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Build each territory's ranked list of representatives.

    ``room_ahead`` is the remaining capacity of all higher-ranked representatives, and ``opens`` is the first
    priority at which they are all full. The null-territory list is the fallback: all representatives by id.
    """
    by_territory = experience.filter("territory IS NOT NULL").join(cutoffs, "staff_id")
    fallback = cutoffs.select("*", *aliased_columns(territory="NULL", experience="0L"))
    rank_window = "PARTITION BY territory ORDER BY experience DESC, staff_id"
    over_preceding = (
        f"OVER ({rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    window_cols = aliased_columns(
        room_ahead=f"coalesce(sum(room) {over_preceding}, 0)",
        opens=f"coalesce(max(cutoff) {over_preceding}, 0) + 1",
    )
    return by_territory.unionByName(fallback).select("*", *window_cols)


def _prune_preferences(
    preferences: DataFrame, block_candidates: DataFrame, block_size: int
) -> DataFrame:
    """Filter preferences to the lists a block uses and the entries reachable by ``block_size`` candidates."""
    block_territories = block_candidates.selectExpr(
        "block AS for_block", _EXPLODE_TERRITORY_LISTS
    ).distinct()
    reachable = preferences.filter(f"room_ahead < {block_size}").select(
        "territory", "staff_id", "room", "room_ahead"
    )
    return skew_safe_join(reachable, block_territories, "territory", "inner")


def _compute_admission_cutoffs(
    block_candidates: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Return ``room_left`` and the ``last_admitted`` priority for each representative assigned in a block."""

    def assign_block(candidate_table: pa.Table, preference_table: pa.Table) -> pa.Table:
        def iter_rows(table: pa.Table, *columns: str) -> zip:
            return zip(*(table[column].to_pylist() for column in columns))

        remaining_capacity = {}
        last_admitted = {}
        territory_stacks = defaultdict(list)
        worst_first = preference_table.sort_by([("room_ahead", "descending")])
        for territory, staff_id, capacity in iter_rows(
            worst_first, "territory", "staff_id", "room"
        ):
            territory_stacks[territory].append(staff_id)
            remaining_capacity[staff_id] = capacity
        for priority, territory in iter_rows(
            candidate_table.sort_by("priority"), "priority", "territory"
        ):
            for stack in (territory_stacks[territory], territory_stacks[None]):
                while stack and not remaining_capacity[stack[-1]]:
                    stack.pop()
                if stack:
                    remaining_capacity[stack[-1]] -= 1
                    last_admitted[stack[-1]] = priority
                    break
        records = [
            {
                "staff_id": key,
                "room_left": remaining_capacity[key],
                "last_admitted": last_priority,
            }
            for key, last_priority in last_admitted.items()
        ]
        fields = {
            "staff_id": preference_table["staff_id"].type,
            "room_left": pa.int64(),
            "last_admitted": pa.int64(),
        }
        return pa.Table.from_pylist(records, pa.schema(fields))

    cogrouped = block_candidates.groupBy("block").cogroup(
        preferences.groupBy("for_block")
    )
    return cogrouped.applyInArrow(
        assign_block, "staff_id string, room_left bigint, last_admitted bigint"
    )


def _build_offers(preferences: DataFrame) -> DataFrame:
    """Return the priority range in which each representative is the best available, per territory and ``run``."""
    run_expr = f"explode(sequence(opens DIV {_PRIORITIES_PER_RUN}, cutoff DIV {_PRIORITIES_PER_RUN})) AS run"
    available = preferences.filter("opens <= cutoff")
    return available.selectExpr(
        "territory",
        run_expr,
        "opens",
        "cutoff",
        "struct(staff_id, experience) AS offer",
    )


def _match_candidates(candidates: DataFrame, offers: DataFrame) -> DataFrame:
    """Match each candidate to the most experienced representative whose offer covers its priority."""
    exploded = candidates.selectExpr(
        "household_id",
        "priority",
        f"priority DIV {_PRIORITIES_PER_RUN} AS run",
        _EXPLODE_TERRITORY_LISTS,
    )
    matches = skew_safe_join(exploded, offers, ["territory", "run"], "inner").filter(
        "priority BETWEEN opens AND cutoff"
    )
    best_offer_cols = aliased_columns(
        household_id="first(household_id)", offer="max_by(offer, offer.experience)"
    )
    return (
        matches.groupBy("priority")
        .agg(*best_offer_cols)
        .select("household_id", "priority", "offer.*")
    )
