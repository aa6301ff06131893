"""Household giving history at gift, day and fiscal year grain.

Per-household window functions run on daily or yearly aggregates, which stay small regardless of gift count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import literal, as_money, aliased_columns, total
from hearthledger.functions.text import is_populated
from hearthledger.model.credit import join_on_gift
from hearthledger.operators.joins import skew_safe_join
from hearthledger.operators.ranking import first_per_group
from hearthledger.operators.running import add_range_buckets, add_running_totals
from hearthledger.settings import Settings
from hearthledger.sources.schemas import GIFT_KEY
from hearthledger.sources.scratch import stage

# Sort order of gifts within a household.
GIFT_ORDER = ("gift_dt", "gift_no", "session_no")

# Households with more gifts than this are split across multiple tasks for sequencing.
GIFTS_PER_TASK = 100_000


def with_source(gifts: DataFrame, channel_feed: DataFrame) -> DataFrame:
    """Add each gift's minimum populated ``gift_source`` from the channel feed, defaulting to 'Unknown'."""
    sources = (
        channel_feed.filter(is_populated("gift_source"))
        .groupBy(*GIFT_KEY)
        .agg(*aliased_columns(_source="min(gift_source)"))
    )
    joined = join_on_gift(gifts, sources, "left")
    return joined.select(
        "*", *aliased_columns(gift_source="coalesce(_source, 'Unknown')")
    ).drop("_source")


def received_gifts(counted_gifts: DataFrame, settings: Settings) -> DataFrame:
    """Return gifts from known households dated on or before the as-of date, adding ``amount``."""
    received = counted_gifts.filter(
        f"{is_populated('household_id')} AND gift_dt <= {literal(settings.as_of)}"
    )
    return received.select("*", *aliased_columns(amount=as_money("total_amt")))


def first_gifts(counted_gifts: DataFrame) -> DataFrame:
    """Return each household's first gift, whether posted or not. Null dates sort last."""
    candidates = counted_gifts.filter("household_id IS NOT NULL").select(
        "household_id",
        *aliased_columns(
            first_gift_dt="gift_dt",
            first_gift_no="gift_no",
            first_session_no="session_no",
        ),
        *aliased_columns(first_gift_fy="fiscal_year"),
        "donor_id",
    )
    return earliest_of(candidates)


def earliest_of(candidates: DataFrame) -> DataFrame:
    """Return the earliest row per household. ``candidates`` must have the ``first_gifts`` schema."""
    order_by = ["first_gift_dt NULLS LAST", "first_gift_no", "first_session_no"]
    return first_per_group(candidates, ["household_id"], order_by)


def with_gift_sequence(
    gifts: DataFrame, gifts_per_task: int = GIFTS_PER_TASK, stored: bool = False
) -> DataFrame:
    """Add ``gift_seq``, ``lifetime_amount``, ``days_since_previous`` and ``previous_source``.

    A typical household uses a single window partition. Skewed households, such as a fund with anonymous
    donors, are split into range buckets that are processed in parallel. The input is read several times,
    so it is staged first unless ``stored`` indicates that it is already materialised.
    """
    columns = [
        "session_no",
        "gift_no",
        "donor_id",
        "household_id",
        "gift_dt",
        "fiscal_year",
        "amount",
        "gift_source",
    ]
    gifts = gifts.select(*columns) if stored else stage(gifts.select(*columns))
    skewed_households = (
        gifts.groupBy("household_id")
        .agg(*aliased_columns(_gifts="count(*)"))
        .filter(f"_gifts > {gifts_per_task}")
    )
    bucketed = gifts.select("*", *aliased_columns(_range="int(NULL)"))
    if not skewed_households.isEmpty():
        skewed_households = stage(skewed_households)
        skewed_gifts = add_range_buckets(
            skew_safe_join(gifts, skewed_households, "household_id", "left_semi"),
            ["household_id", *GIFT_ORDER],
        )
        bucketed = skew_safe_join(
            bucketed, skewed_households, "household_id", "left_anti"
        ).unionByName(skewed_gifts)
    sequenced = add_running_totals(
        bucketed,
        ["household_id"],
        GIFT_ORDER,
        block="_range",
        sums={"gift_seq": "1", "given_so_far": "amount"},
        previous={"previous_dt": "gift_dt", "previous_source": "gift_source"},
    )
    return sequenced.select(
        *columns,
        "gift_seq",
        *aliased_columns(
            days_since_previous="datediff(gift_dt, previous_dt)",
            lifetime_amount=as_money("given_so_far"),
        ),
        "previous_source",
    )


def rfm_measures(gifts: DataFrame, settings: Settings) -> DataFrame:
    """Compute recency in days, gift count and total amount per household over its full history."""
    return gifts.groupBy("household_id").agg(
        *aliased_columns(
            recency_days=f"datediff({literal(settings.as_of)}, max(gift_dt))",
            gifts="count(*)",
            amount=total("amount"),
        )
    )


def daily_totals(gifts: DataFrame) -> DataFrame:
    """Sum gift amounts by household and gift date."""
    return gifts.groupBy("household_id", "fiscal_year", "gift_dt").agg(
        *aliased_columns(amount=total("amount"))
    )


def yearly_totals(gifts: DataFrame, /, **measures: str) -> DataFrame:
    """Aggregate ``amount`` and any additional ``measures`` by household and fiscal year.

    ``first_fy`` is the household's first giving year and ``years_so_far`` is its running count of giving
    years. ``previous_amount`` and ``next_amount`` are the adjacent years' totals, or null without gifts.
    """
    year_window = "OVER (PARTITION BY household_id ORDER BY fiscal_year)"
    return (
        gifts.groupBy("household_id", "fiscal_year")
        .agg(*aliased_columns(amount=total("amount"), **measures))
        .select(
            "*",
            *aliased_columns(
                first_fy=f"first(fiscal_year) {year_window}",
                years_so_far=f"row_number() {year_window}",
                previous_amount=f"if(lag(fiscal_year) {year_window} = fiscal_year - 1, lag(amount) {year_window}, NULL)",
                next_amount=f"if(lead(fiscal_year) {year_window} = fiscal_year + 1, lead(amount) {year_window}, NULL)",
            ),
        )
    )


def yearly_movements(yearly_giving: DataFrame) -> DataFrame:
    """Classify each household's year-over-year ``movement`` for every giving year and the year after it.

    ``prior_amount`` and ``current_amount`` are null for a year without gifts.
    """
    movement = """CASE
        WHEN fiscal_year = first_fy THEN 'New'
        WHEN previous_amount IS NULL THEN 'Reactivated'
        WHEN amount > previous_amount THEN 'Upgraded'
        WHEN amount < previous_amount THEN 'Downgraded'
        ELSE 'Steady'
    END"""
    current_year_row = f"fiscal_year, {movement}, previous_amount, amount"
    next_year_row = (
        "fiscal_year + 1, if(next_amount IS NULL, 'Lapsed', NULL), amount, NULL"
    )
    stack_expr = f"stack(2, {current_year_row}, {next_year_row}) AS (fiscal_year, movement, prior_amount, current_amount)"
    return yearly_giving.selectExpr("household_id", stack_expr).filter(
        "movement IS NOT NULL"
    )
