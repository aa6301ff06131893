"""Views of the intermediate steps behind the warehouse tables, for ad hoc analysis and lineage tracing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import aliased_columns
from hearthledger.functions.levels import giving_level
from hearthledger.model.anchors import daily_anchors
from hearthledger.model.history import yearly_totals
from hearthledger.model.households import PROGRAMME_AMOUNTS
from hearthledger.model.lifecycle import giving_flags
from hearthledger.model.people import HOUSEHOLD_ATTRIBUTES
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.extracts import Sources


def household_members(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each person with their spouse and shared household key."""
    return GivingModel.open(spark, source_dir, settings).people.select(
        "emplid", "spouse_emplid", "household_id"
    )


def person_code_lists(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each person's constituent types, service indicators and stewardship involvements as lists."""
    model = GivingModel.open(spark, source_dir, settings)
    return (
        model.sources["crm_personal_data"]
        .select("emplid")
        .join(model.code_lists, "emplid", "left")
    )


def household_attributes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each household's size, partner flags, postal code, source, territory and most recent death."""
    return GivingModel.open(spark, source_dir, settings).attributes(
        *HOUSEHOLD_ATTRIBUTES
    )


def credited_gifts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the single donor and household credited with each recognised gift."""
    model = GivingModel.open(spark, source_dir, settings)
    credited = model.credited(model.sources["gift_details"])
    return credited.select(
        "session_no", "gift_no", "sa_id_type", "donor_id", "household_id"
    )


def eligible_gift_lines(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return eligible gift lines across all dates, with household and account class."""
    return GivingModel.open(spark, source_dir, settings).eligible_lines.select(
        "session_no",
        "gift_no",
        "donor_id",
        "household_id",
        "sa_id_type",
        "gift_dt",
        "fiscal_year",
        "designation",
        "designation_type",
        "designation_amt",
        "av_fasb_type",
    )


def household_donor_category(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each household's publication, radio and institute totals and the resulting donor category."""
    giving = GivingModel.open(spark, source_dir, settings).giving
    return giving.select(
        "household_id", "total_amt", *PROGRAMME_AMOUNTS, "donor_category"
    )


def reporting_anchors(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    since: date | None = None,
) -> DataFrame:
    """Return the latest posted gift, current fiscal year and reporting window start for each run date.

    Run dates range from ``since`` (default: the start of the last complete fiscal year) to the as-of date.
    """
    sources = Sources(spark, source_dir, settings)
    since = since or settings.fiscal.first_day(settings.last_complete_fy)
    return daily_anchors(
        sources["gift_details"], sources["gift_sessions"], since, settings
    )


def household_giving_flags(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return when each household first gave and its look-back giving flags for each reported year."""
    model = GivingModel.open(spark, source_dir, settings)
    return giving_flags(model.giving_history, model.reported_years)


def household_first_gift(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each household's first recorded gift across all dates."""
    return GivingModel.open(spark, source_dir, settings).first_gifts


def household_gifts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each household's gift sequence, with days since the previous gift and a running total."""
    return GivingModel.open(spark, source_dir, settings).sequenced_gifts.drop(
        "previous_source"
    )


def household_fiscal_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return totals per household and fiscal year, with the giving levels for that year and the prior year."""
    gifts = GivingModel.open(spark, source_dir, settings).received_gifts
    return yearly_totals(gifts, gifts="count(*)", largest_gift="max(amount)").select(
        "household_id",
        "fiscal_year",
        "gifts",
        "amount",
        "largest_gift",
        *aliased_columns(
            year_level=giving_level("amount", settings),
            previous_level=f"nvl2(previous_amount, {giving_level('previous_amount', settings)}, NULL)",
        ),
    )
