"""Tests for reports and audits using small inputs and hand-calculated expected results."""

from datetime import date

import pytest

from hearthledger.audits.gifts import (
    credit_tie_audit,
    ledger_reconciliation,
    posting_delays,
    programme_keying_audit,
)
from hearthledger.reports.channels import appeal_performance
from hearthledger.reports.portfolios import portfolio_revenue_as_assigned
from hearthledger.reports.revenue import fiscal_year_pacing, giving_concentration
from hearthledger.reports.stewardship import pledge_fulfilment
from tests.compare import collect_by_key, collect_sorted_rows


def test_pledge_fulfilment_applies_payments_in_date_order(spark, office, tmp_path):
    for gift_no, amount in [(101, 999), (101, 300), (102, 100), (103, None)]:
        office.gift(
            "A", "2024-01-01", amount, gift_no=gift_no, gift_type="PL", gift_amt_entry=0
        )
    payments = [
        (101, "2024-03-01", 200),
        (101, "2024-02-01", 100),
        (101, "2024-04-01", 50),
        (101, "2024-01-15", -40),
    ]
    for pledge_no, gift_date, amount in [
        *payments,
        (102, None, 100),
        (103, "2024-02-01", 5),
        (104, "2024-02-01", 7),
    ]:
        office.gift("A", gift_date, amount, pledge_gift_no=pledge_no)

    pledge_date = date(2024, 1, 1)
    assert collect_sorted_rows(pledge_fulfilment(spark, office.write(tmp_path))) == [
        (101, pledge_date, 300, 3, 350, date(2024, 3, 1), "Fulfilled"),
        (102, pledge_date, 100, 1, 100, None, "Fulfilled"),
        (103, pledge_date, None, 1, 5, None, "Open"),
        (104, None, None, 1, 7, None, "No Pledge"),
    ]


def test_ledger_reconciliation_assigns_first_matching_reason(spark, office, tmp_path):
    office.account("AGENCY", account_class="4")
    office.gift(None, "2025-01-01", 1, business_unit="org", adjustment_flg="Y")
    office.gift(None, "2025-01-01", 2, adjustment_flg=None, gift_amt_entry=0)
    office.gift(None, "2025-01-01", 3, gift_amt_entry=0)
    office.gift(None, "2025-01-01", 4, fund="AGENCY")
    office.gift("A", "2025-01-01", 5, fund="AGENCY", sess_status="O")
    office.gift("A", "2025-01-01", 6, av_post_dt=None)
    office.gift("A", "2010-01-01", 7)
    office.gift("A", None, 8)
    office.gift("A", "2025-01-01", 9, gift_amt=10)

    assert collect_sorted_rows(
        ledger_reconciliation(spark, office.write(tmp_path))
    ) == [
        (2010, "outside_window", 1, 7, 0),
        (2025, "adjusted", 1, 2, 0),
        (2025, "excluded_account", 1, 5, 0),
        (2025, "no_amount", 1, 3, 0),
        (2025, "no_credit", 1, 4, 0),
        (2025, "other_unit", 1, 1, 0),
        (2025, "reported", 1, 10, 9),
        (2025, "unposted", 1, 6, 0),
        (None, "outside_window", 1, 8, 0),
    ]


def test_concentration_counts_only_households_with_positive_totals(
    spark, office, tmp_path
):
    for donor, amount in {"A": 70, "B": 10, "C": 10, "D": 10, "E": -5}.items():
        office.gift(donor, "2025-01-01", amount, gift_amt_entry=1)
    office.gift("A", "2024-01-01", 5)

    assert collect_sorted_rows(giving_concentration(spark, office.write(tmp_path))) == [
        (2024, 1, 5, 1, 1, 1, 0),
        (2025, 4, 100, 0.7, 0.7, 2, pytest.approx(3 * 60 / (4 * 100))),
    ]


def test_pacing_compares_leap_day_with_prior_year_february_28(spark, office, tmp_path):
    gifts = [
        ("A", "2023-02-28", 1),
        ("B", "2023-03-01", 2),
        ("A", "2023-07-01", 4),
        ("A", "2024-02-29", 8),
    ]
    for donor, gift_date, amount in [*gifts, ("C", "2020-07-01", 16)]:
        office.gift(donor, gift_date, amount)

    pacing = fiscal_year_pacing(spark, office.write(tmp_path))
    pacing_by_date = collect_by_key(pacing, *pacing.columns)
    assert (min(pacing_by_date), max(pacing_by_date), len(pacing_by_date)) == (
        date(2021, 7, 1),
        date(2025, 11, 15),
        1599,
    )
    assert pacing_by_date[date(2021, 7, 1)] == (0, 0, 0, 16, 1)
    assert pacing_by_date[date(2024, 2, 29)] == (8, 12, 1, 1, 1)
    assert pacing_by_date[date(2024, 3, 1)] == (0, 12, 1, 3, 2)
    assert pacing_by_date[date(2025, 2, 28)] == (0, 0, 0, 4, 1)
    assert pacing_by_date[date(2025, 3, 1)] == (0, 0, 0, 12, 1)


def test_revenue_is_attributed_to_staff_assigned_on_gift_date(spark, office, tmp_path):
    office.person("A")
    assignments = [
        ("R1", "MAJ", None, "2025-01-10"),
        ("R3", "GEN", "2025-01-10", "2025-01-20"),
        ("R2", "GEN", "2025-01-20", "2025-01-20"),
        ("R0", "GEN", "2025-02-01", "2025-01-01"),
    ]
    for staff, purpose, start, end in assignments * 2:
        office.add(
            "crm_staff_assignments",
            emplid="A",
            staff_id=staff,
            purpose_cd=purpose,
            start_dt=start,
            end_dt=end,
        )
    for day, amount in {9: 1, 10: 2, 19: 4, 20: 8, 21: 16}.items():
        office.gift("A", f"2025-01-{day:02}", amount)

    assert collect_sorted_rows(
        portfolio_revenue_as_assigned(spark, office.write(tmp_path))
    ) == [
        (2025, "R1", "MAJ", 1, 1, 1),
        (2025, "R2", "GEN", 1, 1, 8),
        (2025, "R3", "GEN", 2, 1, 6),
        (2025, None, None, 1, 1, 16),
    ]


def test_credit_tie_audit_lists_only_top_ranked_ties_between_households(
    spark, office, tmp_path
):
    for emplid in "ABCD":
        office.person(emplid)
    office.marry("A", "B")
    same_household_gift, cross_household_gift, lower_rank_tie_gift = (
        office.gift("A", "2025-01-01") for _ in range(3)
    )
    office.recognise(same_household_gift, "B")
    for emplid in "BC":
        office.recognise(cross_household_gift, emplid)
    for emplid in "CD":
        office.recognise(lower_rank_tie_gift, emplid, recognition_type="S")

    assert collect_sorted_rows(credit_tie_audit(spark, office.write(tmp_path))) == [
        ("00002", 2, date(2025, 1, 1), 100, "A-B", 2)
    ]


def test_keying_audit_lists_only_mismatches_that_affect_a_measure(
    spark, office, tmp_path
):
    for fund, programme in {
        "SCHOOL": "ED",
        "SHOW": "SH",
        "SPOT": "RU",
        "VAGUE": None,
    }.items():
        office.account(fund, programme)
        for entered_type in ("IN", "RU"):
            office.gift("A", "2025-01-01", fund=fund, av_inst_type=entered_type)
    office.gift("A", "2025-01-01", fund="SCHOOL", av_inst_type="TW", adjustment_flg="Y")

    audit = programme_keying_audit(spark, office.write(tmp_path))
    assert collect_sorted_rows(
        audit.select("designation", "designation_type", "mismatch")
    ) == [
        ("SCHOOL", "RU", "both"),
        ("SHOW", "IN", "category"),
        ("SHOW", "RU", "underwriting"),
        ("SPOT", "IN", "both"),
    ]


def test_posting_delays_reports_lag_and_gifts_posted_after_year_end(
    spark, office, tmp_path
):
    for amount, post_date in {
        1: "2025-06-20",
        2: "2025-06-30",
        4: "2025-07-10",
        8: None,
    }.items():
        office.gift("A", "2025-06-20", amount, av_post_dt=post_date)
    assert collect_sorted_rows(posting_delays(spark, office.write(tmp_path))) == [
        (2025, 4, 1, 10, pytest.approx(19), 1, 4)
    ]


def test_appeal_performance_resolves_bucket_by_lifecycle_key(spark, office, tmp_path):
    office.gift("A", "2125-01-01", 1, av_post_dt="1999-01-01")
    office.gift("A", "2024-01-01", 2)
    office.gift("A", "2025-01-01", 4)
    office.gift("A", "2052-01-01", 8)
    office.gift("B", "2025-01-01", 16, fund="NO ACCOUNT")

    report = appeal_performance(spark, office.write(tmp_path)).filter(
        "dimension = 'designation'"
    )
    assert collect_sorted_rows(report.drop("dimension")) == [
        ("GENERAL", 2024, "New Donor", 1, 1, 1, 2),
        ("GENERAL", 2025, "New Last Year", 1, 0, 1, 4),
        ("GENERAL", 2052, "Unclassified", 1, 0, 1, 8),
        ("GENERAL", 2125, "New Last Year", 1, 0, 1, 1),
        ("NO ACCOUNT", 2025, "Unclassified", 1, 1, 1, 16),
    ]
