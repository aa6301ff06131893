"""Validate approximate aggregations and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from hearthledger import Warehouse
from hearthledger.reports.estimates import (
    PERCENTILES,
    REACH_TABLE,
    approx_audience_overlap,
    approx_gift_percentiles,
    approx_household_reach,
)
from hearthledger.reports.segments import appeal_holdout_sample
from tests.compare import run_reference_sql, collect_sorted_rows


@pytest.fixture(params=["messy", "large"])
def source_dir(request, messy_dir, data_dir):
    """Return the path to the edge-case dataset or to one large enough that the sketches become approximate."""
    return messy_dir if request.param == "messy" else str(data_dir / "sf0.1")


def test_household_reach(spark, source_dir, stored):
    lines_sql = "FROM eligible_gift_lines WHERE fiscal_year IS NOT NULL AND household_id <> ' ' AND designation <> ' '"
    exact_rows = run_reference_sql(
        source_dir,
        f"""SELECT ['designation_year', 'designation', 'year', 'all'][grouping(designation, fiscal_year) + 1],
                   designation, fiscal_year, count(*), count(DISTINCT household_id)
            {lines_sql} GROUP BY CUBE (designation, fiscal_year)""",
    ).fetchall()
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(
            approx_household_reach(spark, source_dir, stored)
        )
    }
    assert estimates.keys() == {row[:4] for row in exact_rows}
    assert all(
        estimates[row[:4]] == pytest.approx(row[4], rel=0.05, abs=2)
        for row in exact_rows
    )

    sketches_df = (
        Warehouse(spark, stored.warehouse_dir)
        .table(REACH_TABLE)
        .read()
        .filter("fiscal_year > 2020")
    )
    recent_households = run_reference_sql(
        source_dir, f"SELECT DISTINCT household_id {lines_sql} AND fiscal_year > 2020"
    ).fetchall()
    [(merged_estimate,)] = sketches_df.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch))"
    ).collect()
    assert merged_estimate == pytest.approx(len(recent_households), rel=0.05)


def test_estimates_ignore_duplicates_and_row_order(spark, office, tmp_path):
    for i in range(6_000):
        office.gift(f"H{i}", "2025-01-01", fund=f"D{min(i % 9, 5)}")
    for line in office.rows["gift_designations"]:
        line["intv_cd"] = line["designation"]
    baseline_dir = office.write(tmp_path / "once")
    office.rows["gift_designations"] *= 2
    for table in ("gift_details", "gift_recognition", "gift_designations"):
        office.rows[table] = [
            {**row, "gift_no": -row["gift_no"]} for row in reversed(office.rows[table])
        ]
    duplicated_dir = office.write(tmp_path / "repeated")

    for job in (approx_household_reach, approx_audience_overlap):
        assert collect_sorted_rows(
            job(spark, baseline_dir).drop("line_count")
        ) == collect_sorted_rows(job(spark, duplicated_dir).drop("line_count"))


def test_gift_percentiles(spark, source_dir):
    exact_rows = run_reference_sql(
        source_dir,
        """SELECT fiscal_year, gift_source, list(amount ORDER BY amount)
           FROM household_gifts GROUP BY fiscal_year, ROLLUP (gift_source)""",
    ).fetchall()
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_gift_percentiles(spark, source_dir))
    }
    assert len(estimates) == len(exact_rows)
    for year, source, amounts in exact_rows:
        num_gifts, *values = estimates[year, source]
        assert (
            num_gifts == len(amounts)
            and values == sorted(values)
            and set(values) <= set(amounts)
        )
        for percentile, value in zip(PERCENTILES, values):
            assert bisect_left(amounts, value) <= math.ceil(
                (percentile / 100 + 0.002) * num_gifts
            )
            assert bisect_right(amounts, value) >= math.floor(
                (percentile / 100 - 0.002) * num_gifts
            )


def test_audience_overlap(spark, source_dir):
    reference_result = run_reference_sql(
        source_dir,
        """SELECT intv_cd, list(household_id) FROM counted_lines
           WHERE intv_cd <> ' ' AND household_id <> ' ' GROUP BY ALL""",
    )
    audiences = {
        initiative: set(households)
        for initiative, households in reference_result.fetchall()
    }
    estimates = collect_sorted_rows(approx_audience_overlap(spark, source_dir))
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for a, b, union_size, intersection_size in estimates:
        tolerance = max(0.06 * len(audiences[a] | audiences[b]), 2)
        assert union_size == pytest.approx(
            len(audiences[a] | audiences[b]), abs=tolerance
        )
        assert intersection_size == pytest.approx(
            len(audiences[a] & audiences[b]), abs=tolerance
        )
        assert 0 <= intersection_size <= union_size


def test_holdout_uniformly_samples_ten_percent_of_each_stratum(spark, source_dir):
    expected = run_reference_sql(
        source_dir,
        """SELECT household_id, y.lifecycle_status, giving_level, count(*) OVER (PARTITION BY sort_order, giving_level)
           FROM lifecycle_years y JOIN household_info USING (household_id)
           WHERE target_fy = anchor_fy AND household_deceased = 'No' AND household_id <> ' '""",
    )
    sample = collect_sorted_rows(appeal_holdout_sample(spark, source_dir))
    assert [row[:4] for row in sample] == sorted(expected.fetchall())

    strata = defaultdict(list)
    for row in sample:
        strata[row[1:3]].append(row[4])
    assert all(
        sum(holdout_flags) == len(holdout_flags) // 10
        for holdout_flags in strata.values()
    )
    num_holdouts = sum(map(sum, strata.values()))
    num_low_id_holdouts = sum(
        sum(holdout_flags[: len(holdout_flags) // 2])
        for holdout_flags in strata.values()
    )
    assert num_low_id_holdouts == pytest.approx(
        num_holdouts / 2, abs=2 * math.sqrt(num_holdouts)
    )


def test_holdout_depends_only_on_the_seed(spark, sample_dir, session_options):
    baseline_sample = collect_sorted_rows(
        appeal_holdout_sample(spark, sample_dir, seed=7)
    )
    session_options(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_sorted_rows(appeal_holdout_sample(spark, sample_dir, seed=7))
        == baseline_sample
    )
    assert (
        collect_sorted_rows(appeal_holdout_sample(spark, sample_dir, seed=8))
        != baseline_sample
    )
