"""Performance reports for appeals, channels and radio stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import aliased_columns, safe_divide, total
from hearthledger.functions.text import is_populated
from hearthledger.model.lifecycle import UNCLASSIFIED
from hearthledger.operators.joins import skew_safe_join
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.scratch import stage

APPEAL_DIMENSIONS = ("gift_source", "motivation_cd", "designation")


def appeal_performance(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate giving for each channel, appeal and designation by fiscal year and donor lifecycle status."""
    stack_args = ", ".join(
        f"'{dimension}', {dimension}" for dimension in APPEAL_DIMENSIONS
    )
    lines = GivingModel.open(spark, source_dir, settings).classified_lines.selectExpr(
        f"stack({len(APPEAL_DIMENSIONS)}, {stack_args}) AS (dimension, dimension_value)",
        f"{settings.fiscal.year_sql('gift_dt')} AS fiscal_year",
        f"coalesce(lifecycle_status, '{UNCLASSIFIED}') AS lifecycle_status",
        "household_id",
        "gift_id",
        "first_time_gift",
        "designation_amt",
    )
    group_keys = ["dimension", "dimension_value", "fiscal_year", "lifecycle_status"]
    gift_keys = ["household_id", "gift_id", "first_time_gift"]
    gifts = lines.groupBy(*group_keys, *gift_keys).agg(
        *aliased_columns(amount="sum(designation_amt)")
    )
    return gifts.groupBy(*group_keys).agg(
        *aliased_columns(
            gifts="count(*)",
            first_gifts="count_if(first_time_gift = 'Yes')",
            households="count(DISTINCT household_id)",
            amount=total("amount"),
        )
    )


def station_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up giving by radio station, station group and overall, with a subtotal for underwriters."""
    model = GivingModel.open(spark, source_dir, settings)
    underwriters = model.giver_classes.filter(
        "constituent_type = 'Radio Underwriter' AND household_id IS NOT NULL"
    )
    lines = skew_safe_join(
        model.reported_lines.filter(is_populated("station_group")),
        underwriters.selectExpr("household_id", "true AS underwriter"),
        "household_id",
    ).select("*", *aliased_columns(fiscal_year=settings.fiscal.year_sql("gift_dt")))
    rollup_keys = ["fiscal_year", "station_group", "primary_station"]
    measures = {
        "gifts": "count(DISTINCT gift_id)",
        "households": "count(DISTINCT household_id)",
        "amount": total("designation_amt"),
        "underwriter_amount": total("if(underwriter, designation_amt, NULL)"),
    }
    grain = (
        "CASE grouping_id() WHEN 0 THEN 'station' WHEN 1 THEN 'group' ELSE 'all' END"
    )
    return (
        lines.groupingSets(
            [rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys
        )
        .agg(*aliased_columns(grain=grain, **measures))
        .select("fiscal_year", "grain", "station_group", "primary_station", *measures)
    )


def channel_journeys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate channel transitions between each household's consecutive gifts.

    A first gift is a transition from a null channel. Spark's exact median keeps one counter per distinct
    gap in days, so its memory use is bounded by the date range regardless of the number of transitions.
    """
    gifts = GivingModel.open(spark, source_dir, settings).sequenced_gifts
    measures = aliased_columns(
        moves="count(*)",
        households="count(DISTINCT household_id)",
        amount=total("amount"),
        median_days="median(days_since_previous)",
    )
    transitions = stage(
        gifts.groupBy(
            *aliased_columns(from_source="previous_source", to_source="gift_source")
        ).agg(*measures)
    )
    source_totals = transitions.groupBy("from_source").agg(
        *aliased_columns(departures="sum(moves)")
    )
    return skew_safe_join(transitions, source_totals, "from_source").select(
        *transitions.columns, *aliased_columns(share=safe_divide("moves", "departures"))
    )
