"""Tests that row-numbering and iterative jobs return the same rows when Spark recomputes lost shuffle output."""

import pytest

from hearthledger.plans.views import household_gifts
from hearthledger.reports.networks import household_link_groups
from hearthledger.reports.portfolios import portfolio_candidates
from tests.losses import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "job", [household_gifts, household_link_groups, portfolio_candidates]
)
def test_results_are_unchanged_after_shuffle_loss(
    spark, data_dir, session_options, job
):
    assert_recovers_from_shuffle_loss(
        spark, session_options, lambda: job(spark, str(data_dir / "sf0.001"))
    )
