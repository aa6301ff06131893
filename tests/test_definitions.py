"""Check each job's physical plans and compare its output with its SQL definition, if it has one."""

import pytest

from hearthledger.definitions import list_definitions
from hearthledger.jobs import all_jobs
from hearthledger.plans.giving_model import TABLES
from hearthledger.sources.scratch import stage
from tests.compare import UNSCALABLE_NODES, assert_matches_definition, get_physical_plan

JOBS_WITH_SQL_DEFINITIONS = [name for name in all_jobs() if name in list_definitions()]

# Jobs without a SQL definition. Other test modules validate them against brute-force results or a holdout year.
JOBS_TESTED_SEPARATELY = {
    "appeal_holdout_sample",
    "approx_audience_overlap",
    "approx_gift_percentiles",
    "approx_household_reach",
    "designation_recommendations",
    "household_segments",
    "lapse_risk_model",
    "next_year_value_model",
    "portfolio_allocation",
    "replacement_impact",
    "revenue_forecast",
    "reversed_gifts",
    "update_gift_table",
    "upgrade_propensity_model",
    "warehouse_catalog",
}


def test_plan_check_detects_unscalable_nodes_in_staged_dataframes(spark, written_plans):
    df = spark.range(2)
    stage(df.crossJoin(df.toDF("other")))
    stage(df.groupBy().applyInPandas(lambda pdf: pdf, df.schema))
    assert [bool(UNSCALABLE_NODES.search(plan)) for plan in written_plans] == [
        True,
        True,
    ]


@pytest.mark.parametrize("name", all_jobs())
def test_job_on_messy_sources(spark, messy_dir, name, written_plans):
    result_df = all_jobs()[name](spark, messy_dir)
    assert (
        UNSCALABLE_NODES.findall(
            "\n".join([*written_plans, get_physical_plan(result_df)])
        )
        == []
    )
    if name in JOBS_WITH_SQL_DEFINITIONS:
        rows_compared = assert_matches_definition(result_df, name, messy_dir)
        assert rows_compared > 0


@pytest.mark.parametrize("name", TABLES)
def test_warehouse_table_on_sample_sources(spark, sample_dir, name):
    assert_matches_definition(all_jobs()[name](spark, sample_dir), name, sample_dir)
