"""Acquisition and retention reports, with households grouped into cohorts by first gift date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import (
    as_money,
    aliased_columns,
    safe_divide,
    total,
)
from hearthledger.model.history import GIFT_ORDER, yearly_totals
from hearthledger.operators.calendars import fill_missing_years
from hearthledger.operators.histograms import summarise_with_median
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings


def new_donor_cohorts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report new households, first gift amounts and repeat giving within 90 and 365 days per fiscal quarter.

    A second gift on the same day as the first does not count as a repeat gift.
    """
    gifts = GivingModel.open(spark, source_dir, settings).received_gifts
    household_window = "(PARTITION BY household_id ORDER BY gift_dt)"
    first_gifts = (
        gifts.groupBy("household_id", "fiscal_year", "gift_dt")
        .agg(
            *aliased_columns(
                first_amount="min(struct(gift_no, session_no, amount)).amount"
            )
        )
        .select(
            "*",
            *aliased_columns(
                day_no=f"row_number() OVER {household_window}",
                wait=f"datediff(lead(gift_dt) OVER {household_window}, gift_dt)",
            ),
        )
        .filter("day_no = 1")
    )
    cohort_keys = {
        "cohort_fy": "fiscal_year",
        "cohort_quarter": settings.fiscal.quarter_sql("gift_dt"),
    }
    histogram = first_gifts.groupBy(
        *aliased_columns(**cohort_keys), "first_amount"
    ).agg(
        *aliased_columns(
            households="count(*)",
            within_90="count_if(wait <= 90)",
            within_365="count_if(wait <= 365)",
        )
    )
    cohorts = summarise_with_median(
        histogram,
        list(cohort_keys),
        "first_amount",
        "households",
        households="sum(households)",
        first_gift_amount=total("first_amount * households"),
        again_in_90_days="sum(within_90)",
        again_in_365_days="sum(within_365)",
    )
    return cohorts.selectExpr(
        *cohort_keys,
        "households",
        "first_gift_amount",
        "median AS median_first_gift",
        "again_in_90_days",
        "again_in_365_days",
    )


def first_year_retention(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention of new households into the next fiscal year, by acquisition channel and by portfolio.

    Only cohorts whose second year is complete are reported.
    """
    model = GivingModel.open(spark, source_dir, settings)
    annual_totals = yearly_totals(
        model.sourced_gifts,
        first_source=f"min_by(gift_source, struct({', '.join(GIFT_ORDER)}))",
    )
    dimensions = "stack(2, 'gift_source', first_source, 'staff_id', staff_id) AS (dimension, dimension_value)"
    return (
        annual_totals.filter(
            f"years_so_far = 1 AND fiscal_year < {settings.last_complete_fy}"
        )
        .join(model.holdings, "household_id", "left")
        .selectExpr("fiscal_year AS cohort_fy", dimensions, "amount", "next_amount")
        .groupBy("cohort_fy", "dimension", "dimension_value")
        .agg(
            *aliased_columns(
                households="count(*)",
                retained="count(next_amount)",
                retention_rate=safe_divide("count(next_amount)", "count(*)"),
                first_year_amount=total("amount"),
                second_year_amount=total("next_amount"),
            )
        )
    )


def cohort_value_curve(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report active and continuously active households and cumulative value per household, by cohort and year."""
    annual_totals = yearly_totals(
        GivingModel.open(spark, source_dir, settings).received_gifts
    )
    measures = {
        "active_households": "count(*)",
        "unbroken_households": "count_if(years_so_far = fiscal_year - first_fy + 1)",
        "amount": total("amount"),
    }
    cohort_activity = annual_totals.groupBy("first_fy", "fiscal_year").agg(
        *aliased_columns(**measures)
    )
    cohort_window = "(PARTITION BY first_fy ORDER BY fiscal_year)"
    cohort_size = f"first(active_households) OVER {cohort_window}"
    return fill_missing_years(
        cohort_activity, "first_fy", settings.current_fy, list(measures)
    ).select(
        *aliased_columns(
            cohort_fy="first_fy",
            years_since="fiscal_year - first_fy",
            cohort_households=cohort_size,
        ),
        "active_households",
        "unbroken_households",
        *aliased_columns(
            amount=as_money("amount"),
            value_per_household=safe_divide(
                f"sum(amount) OVER {cohort_window}", cohort_size
            ),
        ),
    )


def giving_streaks(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each household's streaks of consecutive giving years.

    A streak is current if it ends in or after the last complete year, since it can still be extended.
    """
    gifts = GivingModel.open(spark, source_dir, settings).received_gifts
    household_window = "(PARTITION BY household_id ORDER BY fiscal_year)"
    # Gaps and islands: year minus row number is constant within a streak and increases after each gap.
    streak_columns = aliased_columns(
        run=f"fiscal_year - row_number() OVER {household_window}",
        gap=f"fiscal_year - lag(fiscal_year) OVER {household_window} - 1",
    )
    streaks = (
        gifts.select("household_id", "fiscal_year")
        .distinct()
        .select("*", *streak_columns)
        .groupBy("household_id", "run")
        .agg(
            *aliased_columns(
                length="int(count(*))",
                start_fy="min(fiscal_year)",
                end_fy="max(fiscal_year)",
                gap="max(gap)",
            )
        )
    )
    return streaks.groupBy("household_id").agg(
        *aliased_columns(
            years_given="int(sum(length))",
            streaks="int(count(*))",
            longest_streak="max(length)",
            longest_start_fy="max(struct(length, start_fy)).start_fy",
            current_streak=f"max(if(end_fy >= {settings.last_complete_fy}, length, 0))",
            longest_gap="coalesce(max(gap), 0)",
        )
    )
