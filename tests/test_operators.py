"""Validate generic operators against brute-force results, using task sizes small enough to split every input."""

import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from random import Random
from statistics import median

import pyarrow as pa
import pytest

from hearthledger import GivingModel
from hearthledger.model.history import with_gift_sequence
from hearthledger.operators.allocation import allocate_in_order
from hearthledger.operators.baskets import Baskets
from hearthledger.operators.graphs import connected_components, find_nearest_sources
from hearthledger.operators.histograms import summarise_with_median
from hearthledger.operators.running import add_row_numbers
from hearthledger.predictions.recommendations import designation_recommendations
from hearthledger.reports.funds import designation_affinity
from hearthledger.reports.networks import household_link_groups
from hearthledger.reports.portfolios import portfolio_allocation
from tests.compare import (
    assert_matches_definition,
    collect_by_key,
    run_reference_sql,
    collect_sorted_rows,
)


def create_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def test_large_households_are_sequenced_in_blocks(spark, messy_dir):
    gifts_df = with_gift_sequence(
        GivingModel.open(spark, messy_dir).sourced_gifts, gifts_per_task=4
    )
    assert_matches_definition(
        gifts_df.drop("previous_source"), "household_gifts", messy_dir
    )
    lag_expr = "lag(gift_source) OVER (PARTITION BY household_id ORDER BY gift_seq)"
    assert collect_sorted_rows(
        gifts_df.selectExpr(f"previous_source <=> {lag_expr}").distinct()
    ) == [(True,)]


def test_rows_are_numbered_across_range_partitions(spark, session_options):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(f"{i:04}", max(i % 7 - 3, 0)) for i in range(500)]
    numbered_df = add_row_numbers(
        create_df(spark, rows, "id", "size"), ["-size", "id"], "place"
    )
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert collect_by_key(numbered_df, "place", "id", "size") == dict(
        enumerate(expected, start=1)
    )


def test_medians_are_exact_across_blocks(spark):
    rng = Random(2)
    step = Decimal("100.01")
    amounts = {
        size: [step * rng.randrange(-30, 90) for _ in range(size)]
        for size in (1, 2, 9, 400)
    }
    rows = [
        (size, amount, count)
        for size, values in amounts.items()
        for amount, count in Counter(values).items()
    ]
    histogram_df = create_df(
        spark, [*rows, (9, None, 0), (0, None, 0)], "size", "amount", "weight"
    )

    result_df = summarise_with_median(
        histogram_df, ["size"], "amount", "weight", counted="sum(weight)"
    )
    expected = {size: (size, float(median(values))) for size, values in amounts.items()}
    assert collect_by_key(result_df, "size", "counted", "median") == {
        **expected,
        0: (0, None),
    }


def distances(edges, start):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    hops_by_node, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - hops_by_node.keys():
            hops_by_node[neighbour] = hops_by_node[node] + 1
            queue.append(neighbour)
    return hops_by_node


def build_mixed_graph_edges(chain_length):
    rng = Random(3)
    chain = list(pairwise(f"c{i:04}" for i in range(chain_length)))
    star = [("hub", f"s{i}") for i in range(60)]
    return (
        chain
        + star
        + [tuple(f"t{i}" for i in rng.sample(range(90), 2)) for _ in range(70)]
    )


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_with_long_chains(spark, edges_per_task):
    edges = build_mixed_graph_edges(600)
    members = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(
            create_df(spark, edges, "node", "neighbour"), edges_per_task
        )
    ):
        members[component].add(node)
    assert sum(map(len, members.values())) == len(
        {endpoint for edge in edges for endpoint in edge}
    )
    assert all(
        nodes == distances(edges, component).keys()
        for component, nodes in members.items()
    )


def test_connected_components_with_integer_node_ids(spark):
    edges_df = create_df(
        spark, [(-(2**63), 5), (5, 2**63 - 1), (7, 8)], "node", "neighbour"
    )
    component = dict(collect_sorted_rows(connected_components(edges_df)))
    assert (
        component[-(2**63)]
        == component[5]
        == component[2**63 - 1]
        != component[7]
        == component[8]
    )


@pytest.mark.parametrize("chain_length", [21, 80])
def test_nearest_source_breaks_ties_by_id(spark, chain_length):
    edges = build_mixed_graph_edges(chain_length)
    sources = ["c0010", "c0000", "s7", "s3", "t1", "t2", "t3", "alone"]
    expected = {}
    for source in sources:
        for node, hops in distances(edges, source).items():
            expected[node] = min(expected.get(node, (hops, source)), (hops, source))

    edges_df = create_df(spark, edges, "node", "neighbour")
    nearest_df = find_nearest_sources(edges_df, create_df(spark, zip(sources), "node"))
    assert collect_by_key(nearest_df, "node", "hops", "source") == expected


@pytest.fixture(scope="module")
def contents():
    rng = Random(4)
    items = [f"i{i:02}" for i in range(12)]
    random_baskets = {
        f"b{i}": set(rng.choices(items, range(1, 13), k=rng.randint(1, 4)))
        for i in range(2500)
    }
    return {
        **random_baskets,
        "all": {*items, "rare"},
        "nearly all": set(items[1:]),
        "apart": {"unique"},
    }


@pytest.fixture(
    scope="module",
    params=[{}, {"rows_per_task": 2000, "cells_per_task": 50}],
    ids=["one tile", "tiled"],
)
def baskets(spark, contents, request):
    rows = [(basket, item) for basket, items in contents.items() for item in items]
    return Baskets(
        create_df(spark, rows + rows[:50], "owner", "thing"),
        "owner",
        "thing",
        **request.param,
    )


def test_pair_counts(baskets, contents):
    item_counts = Counter(item for items in contents.values() for item in items)
    pair_counts = Counter(
        pair for items in contents.values() for pair in combinations(sorted(items), 2)
    )
    result_df = baskets.pair_counts().select(
        "item_a", "item_b", "baskets_a", "baskets_b", "baskets_both"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
    )


def test_suggestions_consider_every_missing_item(baskets, contents):
    cooccurrences = Counter(
        (a, b) for items in contents.values() for a in items for b in items
    )
    all_items = set().union(*contents.values())
    expected = []
    for basket, items in contents.items():
        scores = {
            b: sum(
                round(1e6 * cooccurrences[a, b] / cooccurrences[a, a]) for a in items
            )
            for b in all_items - items
        }
        top_items = sorted(
            scores, key=lambda item: (-scores[item], -cooccurrences[item, item], item)
        )[:5]
        expected += [
            (basket, rank, item) for rank, item in enumerate(top_items, start=1)
        ]
    assert collect_sorted_rows(baskets.suggestions(5).drop("score")) == sorted(expected)


def reference_allocation(candidates, assignments):
    load = Counter(staff for staff, _ in assignments)
    territory_counts = Counter(row for row in assignments if row[1] is not None)
    capacity = -(-(len(assignments) + len(candidates)) // len(load))
    for household, priority, territory in sorted(
        candidates, key=lambda candidate: candidate[1]
    ):
        _, staff = min(
            (-territory_counts[staff, territory], staff)
            for staff in load
            if load[staff] < capacity
        )
        load[staff] += 1
        yield household, priority, staff, territory_counts[staff, territory]


@pytest.mark.parametrize("block_size", [7, 1000])
def test_allocation_matches_sequential_reference(spark, block_size):
    rng = Random(5)
    assignments = [
        (f"R{min(rng.randrange(14), 11)}", rng.choice([0, 1, 2, 3, None]))
        for _ in range(60)
    ]
    candidates = [
        (f"H{rank}", rank, rng.choice([0, 1, 1, 1, 2, 9, None]))
        for rank in range(1, 131)
    ]
    result_df = allocate_in_order(
        create_df(spark, candidates, "household_id", "priority", "territory"),
        create_df(spark, assignments, "staff_id", "territory"),
        block_size,
    )
    assert collect_sorted_rows(result_df) == sorted(
        reference_allocation(candidates, assignments)
    )


def test_allocation_uses_single_pass_when_many_representatives_reach_capacity(
    spark, written_plans
):
    rng = Random(6)
    assignments = [(f"R{i % 40}", rng.choice([0, 1, 2, None])) for i in range(200)]
    candidates = [
        (f"H{rank}", rank, rng.choice([0, 0, 0, 1, 9, None])) for rank in range(1, 901)
    ]
    result_df = allocate_in_order(
        create_df(spark, candidates, "household_id", "priority", "territory"),
        create_df(spark, assignments, "staff_id", "territory"),
    )
    assert collect_sorted_rows(result_df) == sorted(
        reference_allocation(candidates, assignments)
    )
    assert len(written_plans) == 4


@pytest.mark.parametrize("sources", ["messy_dir", "sample_dir"])
def test_portfolio_allocation(spark, request, sources):
    source_dir = request.getfixturevalue(sources)
    candidates = run_reference_sql(
        source_dir, "SELECT household_id, priority, territory FROM portfolio_candidates"
    )
    assignments = run_reference_sql(
        source_dir,
        """SELECT staff_id, territory FROM household_assignments LEFT JOIN household_attributes USING (household_id)
           WHERE staff_id IS NOT NULL AND household_id <> ' '""",
    )
    expected = sorted(
        reference_allocation(candidates.fetchall(), assignments.fetchall())
    )
    assert (
        expected
        and collect_sorted_rows(portfolio_allocation(spark, source_dir)) == expected
    )


def test_candidates_remain_unassigned_without_representatives(spark, office, tmp_path):
    office.gift("A", "2025-01-01", 5000)
    assert collect_sorted_rows(portfolio_allocation(spark, office.write(tmp_path))) == [
        ("A", 1, None, None)
    ]


@pytest.mark.parametrize(
    "job", [household_link_groups, designation_affinity, designation_recommendations]
)
def test_graph_and_basket_jobs_use_at_least_default_parallelism(
    spark, sample_dir, written_plans, job
):
    job(spark, sample_dir).write.format("noop").mode("overwrite").save()
    pandas_plan = next(plan for plan in written_plans if "InPandas" in plan)
    repartition_match = re.search(
        r"InPandas.*?partitioning\((?:[^)]*, )?(\d+)\), REPARTITION_BY_NUM",
        pandas_plan,
        re.S | re.I,
    )
    assert int(repartition_match[1]) >= spark.sparkContext.defaultParallelism
