"""Validate gift crediting, classification and the central gift table against hand-computed results."""

from datetime import date

import pytest

from hearthledger import GivingModel
from hearthledger.plans.views import credited_gifts, reporting_anchors
from tests.compare import collect_by_key


def test_gift_credit_follows_recognition_precedence(spark, office, tmp_path):
    office.person("A")
    office.link("A", "B")
    office.recognise(office.gift("ORG1", "2025-01-01"), "A", recognition_type="S")
    office.recognise(office.gift("ORG1", "2025-01-01"), "A", recognition_pct=50)
    office.recognise(office.gift("A", "2025-01-01"), "ORG2", sa_id_type=None)
    office.recognise(office.gift("ORG2", "2025-01-01"), "ORG1")
    office.recognise(office.gift("stranger", "2025-01-01"), "A", recognition_type=None)
    office.gift(None, "2025-01-01")

    assert collect_by_key(
        credited_gifts(spark, office.write(tmp_path)),
        "gift_no",
        "donor_id",
        "household_id",
    ) == {
        1: ("A", "A-B"),
        2: ("ORG1", "ORG1"),
        3: ("ORG2", "ORG2"),
        4: ("ORG1", "ORG1"),
        5: ("stranger", "stranger"),
    }


def test_fiscal_year_rolls_over_before_gift_window(spark, office, tmp_path):
    for day in ("2025-06-30", "2025-07-01", "2025-07-19", "2025-07-20", "2025-08-31"):
        office.gift("A", day, sess_status="O")
    office.gift("A", "2025-10-01", av_post_dt=None)

    result_df = reporting_anchors(spark, office.write(tmp_path))
    anchors = collect_by_key(
        result_df, "as_of", "max_gift_dt", "anchor_fy", "window_start"
    )
    assert anchors[date(2025, 6, 29)] == (None, None, None)
    assert anchors[date(2025, 6, 30)] == (date(2025, 6, 30), 2025, date(2020, 7, 1))
    assert anchors[date(2025, 7, 19)] == (date(2025, 7, 19), 2026, date(2020, 7, 1))
    assert anchors[date(2025, 7, 20)] == (date(2025, 7, 20), 2026, date(2021, 7, 1))
    assert anchors[date(2025, 11, 15)] == (date(2025, 8, 31), 2026, date(2021, 7, 1))


def test_lifecycle_tables_are_empty_without_posted_gifts(spark, office, tmp_path):
    office.gift("A", "2025-01-01", av_post_dt=None)
    model = GivingModel.open(spark, office.write(tmp_path))
    assert model.lifecycle_status.count() == model.gift_household_lifecycle.count() == 0
    assert model.household_info.count() == 1
