"""Tests for jobs that update persisted tables, including crash recovery."""

from dataclasses import replace
from datetime import date

import pytest

from hearthledger import GivingModel
from hearthledger.audits.restatement import restated_statuses
from hearthledger.plans.level_history import giving_level_history
from tests.compare import collect_sorted_rows


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def test_new_gifts_close_current_level_record(spark, office, tmp_path, stored):
    office.gift("A", "2024-07-01", 600)
    office.gift("B", "2024-07-01", 10_000)
    giving_level_history(spark, office.write(tmp_path / "first"), stored)
    new_session = office.gift("A", "2025-03-01", 400)["session_no"]
    updated_dir = office.write(tmp_path / "later")

    for _ in range(2):
        assert collect_sorted_rows(
            giving_level_history(spark, updated_dir, stored, from_session=new_session)
        ) == [
            ("A", "General", date(2024, 7, 1), date(2025, 2, 28), False),
            ("A", "Mid-level", date(2025, 3, 1), None, True),
            ("B", "Major", date(2024, 7, 1), None, True),
        ]


@pytest.mark.parametrize("from_session", [None, "99999"])
def test_level_history_removes_stale_households(
    spark, office, tmp_path, stored, from_session
):
    for emplid, amount in {"A": 600, "B": 600, "C": 10_000, "D": 5}.items():
        office.person(emplid)
        office.gift(emplid, "2024-07-01", amount)
    giving_level_history(spark, office.write(tmp_path / "first"), stored)
    office.marry("A", "B")
    office.rows["gift_details"][2]["adjustment_flg"] = "Y"

    assert collect_sorted_rows(
        giving_level_history(
            spark, office.write(tmp_path / "later"), stored, from_session
        )
    ) == [
        ("A-B", "Mid-level", date(2024, 7, 1), None, True),
        ("D", "General", date(2024, 7, 1), None, True),
    ]


def test_late_arriving_gifts_restate_closed_years(spark, office, tmp_path):
    office.gift("A", "2025-01-01")
    previous_df = GivingModel.open(
        spark, office.write(tmp_path / "june")
    ).lifecycle_status
    office.gift("A", "2024-01-01")
    office.gift("B", "2025-06-30")
    office.gift("C", "2025-09-01")
    current_df = GivingModel.open(
        spark, office.write(tmp_path / "november")
    ).lifecycle_status

    assert collect_sorted_rows(restated_statuses(previous_df, current_df)) == [
        ("A", "2023-24", "No Giving History", "New Donor", False),
        ("A", "2024-25", "New Donor", "New Last Year", False),
        ("B", "2024-25", "No Giving History", "New Donor", True),
    ]
