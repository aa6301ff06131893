"""Tests for staff assignment effects, recurring programme enrolment and gift reversals."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from hearthledger.audits.reversals import reversed_gifts
from hearthledger.reports.programmes import assignment_effect, partner_enrolment_flow
from tests.compare import (
    assert_matches_definition,
    collect_by_key,
    run_reference_sql,
    collect_sorted_rows,
)


@pytest.mark.parametrize("job", [assignment_effect, partner_enrolment_flow])
def test_report_matches_definition_on_sample_data(
    spark, sample_dir, session_options, job
):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        assert_matches_definition(job(spark, sample_dir), job.__name__, sample_dir) > 0
    )


def test_assignment_effect_includes_equidistant_peers(spark, office, tmp_path):
    assignments = [
        ("A", "2022-07-01"),
        ("A", "2024-01-01"),
        ("B", None),
        ("B", "2022-07-01"),
        ("C", "2011-01-01"),
    ]
    for emplid, start in assignments:
        office.add(
            "crm_staff_assignments",
            emplid=emplid,
            staff_id=f"R{start}",
            purpose_cd="MAJ",
            start_dt=start,
        )
    for donor, before, after in [
        ("A", 100, 400),
        ("B", 100, 9),
        ("low", 90, 120),
        ("high", 110, 0),
        ("far", 111, 999),
    ]:
        office.person(donor)
        office.gift(donor, "2022-01-01", before)
        office.gift(donor, "2024-01-01", after)
    office.person("C")
    office.gift("C", "2010-01-01", 5)

    assert collect_sorted_rows(assignment_effect(spark, office.write(tmp_path))) == [
        ("A", "R2022-07-01", 2023, 100, 400, 2, -40, 340),
        ("C", "R2011-01-01", 2011, 5, 0, 0, None, None),
    ]


def test_household_stays_enrolled_across_consecutive_member_enrolments(
    spark, office, tmp_path
):
    office.person("A")
    office.person("B")
    office.marry("A", "B")
    for emplid, start, end in [
        ("A", None, "1996-01-31"),
        ("B", "1996-02-29", "1996-03-30"),
        ("B", "1996-04-30", None),
    ]:
        office.add(
            "crm_person_codes",
            emplid=emplid,
            code_set="INVOLVEMENT",
            code="MPP",
            start_dt=start,
            end_dt=end,
        )
    for gift_date in ("1996-02-01", "1996-02-20", "1996-03-01"):
        office.gift("A", gift_date)

    flow = (
        partner_enrolment_flow(spark, office.write(tmp_path))
        .filter("code = 'MPP'")
        .drop("code")
    )
    flow_by_month = collect_by_key(flow, *flow.columns)
    first_months = [flow_by_month[date(1996, month, 1)] for month in range(1, 5)]
    assert first_months == [
        (1, 0, 0, 0, 0),
        (1, 0, 0, 1, 200),
        (0, 0, 1, 0, 0),
        (1, 1, 0, 0, 0),
    ]
    assert len(flow_by_month) == 358 and flow_by_month[date(2025, 10, 1)] == (
        1,
        0,
        0,
        0,
        0,
    )


def reference_reversals(source_dir):
    latest_sessions = dict(
        run_reference_sql(
            source_dir, "SELECT gift_no, max(session_no) FROM gift_details GROUP BY ALL"
        ).fetchall()
    )
    entries = run_reference_sql(
        source_dir,
        """SELECT gift_amt_entry, session_no, gift_no, c.household_id, fiscal_year, amount
           FROM gift_details g JOIN credited_gifts c USING (session_no, gift_no)
           LEFT JOIN household_gifts USING (session_no, gift_no)
           WHERE amount IS NOT NULL OR gift_amt_entry < 0 AND g.gift_dt <= DATE '2025-11-15'
             AND adjustment_flg = 'N' AND business_unit = 'ORG' AND institution = 'ORG'
           ORDER BY g.gift_dt, gift_amt_entry < 0, gift_no""",
    )
    gift_stacks, remaining_counts, reversals = defaultdict(list), Counter(), []
    for entry_amount, *gift in entries.fetchall():
        session_no, gift_no, household_id, fiscal_year, _ = gift
        remaining_counts[household_id, fiscal_year] += 1
        if session_no != latest_sessions[gift_no]:
            reversals += (
                [(*gift, "replaced", latest_sessions[gift_no], gift_no)]
                if entry_amount > 0
                else []
            )
        elif entry_amount > 0:
            gift_stacks[household_id, entry_amount].append(gift)
        elif gift_stacks[household_id, -entry_amount]:
            reversals.append(
                (
                    *gift_stacks[household_id, -entry_amount].pop(),
                    "refunded",
                    session_no,
                    gift_no,
                )
            )
    remaining_counts.subtract(row[2:4] for row in reversals)
    return sorted((*row, remaining_counts[row[2:4]] == 0) for row in reversals)


def test_reversals_match_sequential_reference(
    spark, office, tmp_path, sample_dir, session_options
):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    for _ in range(500):
        donor = rng.choice(["ORG1", "ORG1", f"P{rng.randrange(20)}"])
        gift_date = f"{rng.randrange(2015, 2027)}-01-01"
        office.gift(
            donor,
            gift_date,
            rng.choice([10, 10, -10, -10, 25, -25]),
            gift_no=rng.randrange(2_000),
        )
    for source_dir in (office.write(tmp_path), sample_dir):
        expected = reference_reversals(source_dir)
        assert {row[5] for row in expected} == {"replaced", "refunded"}
        assert collect_sorted_rows(reversed_gifts(spark, source_dir)) == expected
