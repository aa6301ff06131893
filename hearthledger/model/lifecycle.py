"""Household lifecycle status at the start of each fiscal year.

The status depends only on the set of years in which the household gave. Gifts are aggregated to that
set once, so any number of target years can be classified without another scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import literal, aliased_columns, yes_no
from hearthledger.functions.fiscal import lifecycle_key, year_label
from hearthledger.settings import Settings

NEW_DONOR = "New Donor"
NO_HISTORY = "No Giving History"
# Report label for a gift or household that has no lifecycle row.
UNCLASSIFIED = "Unclassified"
LAPSED_STATUSES = ("Recently Lapsed", "Lapsed", "Long Lapsed")

# Lifecycle statuses in report display order.
STATUSES = (
    "Key Multi-Year",
    "New Last Year",
    "Reactivated Last Year",
    NEW_DONOR,
    *LAPSED_STATUSES,
    NO_HISTORY,
)

# A household whose last gift is older than this many years is long lapsed.
LOOKBACK_YEARS = 5

STATUS_COLUMNS = (
    "fiscal_year",
    "lifecycle_status",
    "household_deceased",
    "lifecycle_id",
    "sort_order",
)


def in_history(settings: Settings) -> str:
    """Return a SQL predicate for gifts in the lifecycle history: known account class, dated by the as-of date."""
    return f"classified AND gift_dt <= {literal(settings.as_of)}"


def giving_history(counted_gifts: DataFrame, settings: Settings) -> DataFrame:
    """Collect the distinct ``history_years`` for each household with giving history."""
    history = counted_gifts.filter(in_history(settings))
    return history.groupBy("household_id").agg(
        *aliased_columns(history_years="collect_set(fiscal_year)")
    )


def _explode_target_years(histories: DataFrame, years: range) -> DataFrame:
    target_years = f"CAST(array({', '.join(map(str, years))}) AS ARRAY<INT>)"
    return histories.selectExpr(
        "*",
        "array_min(history_years) AS first_gift_fy",
        f"explode({target_years}) AS target_fy",
    )


def giving_flags(histories: DataFrame, years: range) -> DataFrame:
    """Return the first giving year and lookback giving flags per household and target year."""
    return _explode_target_years(histories, years).select(
        "household_id",
        "target_fy",
        "first_gift_fy",
        *aliased_columns(
            gave_last_year="array_contains(history_years, target_fy - 1)",
            gave_two_years_ago="array_contains(history_years, target_fy - 2)",
            gave_three_to_five=f"exists(history_years, year -> target_fy - year BETWEEN 3 AND {LOOKBACK_YEARS})",
        ),
    )


def status_in_year(target_fy: str) -> str:
    """Return SQL that derives the status in ``target_fy`` from ``history_years``, or null if either is missing.

    Gifts in the target year affect the status only if it is the household's first giving year.
    """

    def gave_years_ago(*offsets: int) -> str:
        return " OR ".join(
            f"array_contains(history_years, {target_fy} - {offset})"
            for offset in offsets
        )

    tenure = f"{target_fy} - array_min(history_years)"
    return f"""CASE
        WHEN {tenure} < 0 THEN '{NO_HISTORY}'
        WHEN {tenure} = 0 THEN '{NEW_DONOR}'
        WHEN {tenure} = 1 THEN 'New Last Year'
        WHEN {gave_years_ago(1)} THEN if({gave_years_ago(2)}, 'Key Multi-Year', 'Reactivated Last Year')
        WHEN {gave_years_ago(2)} THEN 'Recently Lapsed'
        WHEN {gave_years_ago(*range(3, LOOKBACK_YEARS + 1))} THEN 'Lapsed'
        WHEN {tenure} > {LOOKBACK_YEARS} THEN 'Long Lapsed'
    END"""


def deceased_before(target_fy: str) -> str:
    """Return a SQL Yes/No flag for whether all members died before ``target_fy``, based on ``last_death_fy``."""
    return yes_no(f"last_death_fy < {target_fy}")


def classify_lifecycle(
    histories: DataFrame, deaths: DataFrame, years: range
) -> DataFrame:
    """Return one row per household and year, with ``target_fy``, ``first_gift_fy`` and the status columns.

    All columns of ``histories`` are preserved. ``deaths`` provides ``last_death_fy`` per household;
    organisations are absent from it and are never flagged as deceased.
    """
    with_deaths = histories.filter("size(history_years) > 0").join(
        deaths, "household_id", "left"
    )
    classified = _explode_target_years(with_deaths, years).select(
        "*",
        *aliased_columns(
            fiscal_year=year_label("target_fy"),
            lifecycle_status=status_in_year("target_fy"),
            household_deceased=deceased_before("target_fy"),
            lifecycle_id=lifecycle_key("target_fy"),
        ),
    )
    display_order = ", ".join(map(literal, STATUSES))
    return classified.select(
        "*",
        *aliased_columns(
            sort_order=f"int(array_position(array({display_order}), lifecycle_status))"
        ),
    )
