"""Household classification by constituent type, donor category and giving level."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import literal, as_money, aliased_columns, total
from hearthledger.functions.levels import giving_level
from hearthledger.model.lifecycle import in_history
from hearthledger.settings import Settings

PROGRAMME_AMOUNTS = ("publication_amt", "radio_amt", "institute_amt")

# Categorise by the programme that received the full amount, else the one with the strictly largest share.
_DONOR_CATEGORY = """CASE total_amt
    WHEN publication_amt THEN 'Publication Only'
    WHEN radio_amt THEN 'Radio Only'
    WHEN institute_amt THEN 'Institute Only'
    ELSE CASE
        WHEN publication_amt > greatest(radio_amt, institute_amt) THEN 'Combo Publication'
        WHEN radio_amt > greatest(publication_amt, institute_amt) THEN 'Combo Radio'
        ELSE 'Combo Institute'
    END
END"""

_CONSTITUENT_TYPE = """CASE
    WHEN bool_or(from_person) THEN 'Person'
    WHEN bool_or(from_underwriter) THEN 'Radio Underwriter'
    ELSE 'Organization'
END"""

_ORIGIN_CONDITIONS = {
    "from_person": "sa_id_type = 'P'",
    "from_underwriter": "sa_id_type = 'O' AND underwriting",
}

_TOTAL_AGGREGATES = {
    "total_amt": "CAST(sum(total_amt) AS DECIMAL(28, 2))",
    **{column: total(column) for column in PROGRAMME_AMOUNTS},
}


def summarise_giving(counted_gifts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate gifts to one row per household with all the metrics that household-level jobs need.

    Jobs that combine type, level, lifecycle and totals read this once instead of scanning the gifts
    for each; Spark prunes the columns they do not select.

    Type, category and level use all counted gifts, including undated and future-dated ones. ``gifts``,
    ``lifetime_amount``, the dates, ``largest_gift`` and ``amount_by_year`` cover gifts received by the
    as-of date. ``history_years`` and ``amount_by_year`` have one entry per fiscal year.
    """
    is_received = f"gift_dt <= {literal(settings.as_of)}"
    yearly_giving = counted_gifts.groupBy("household_id", "fiscal_year").agg(
        *aliased_columns(
            **{column: f"sum({column})" for column in ("total_amt", *PROGRAMME_AMOUNTS)}
        ),
        *aliased_columns(
            **{
                name: f"bool_or({condition})"
                for name, condition in _ORIGIN_CONDITIONS.items()
            }
        ),
        *aliased_columns(
            level_amt=f"sum(total_amt) FILTER (WHERE gift_dt >= {literal(settings.levels_since)})",
            has_history=f"bool_or({in_history(settings)})",
            gifts=f"count_if({is_received})",
            amount=total("total_amt", is_received),
            first_gift_dt=f"min(gift_dt) FILTER (WHERE {is_received})",
            last_gift_dt=f"max(gift_dt) FILTER (WHERE {is_received})",
            largest_gift=f"max({as_money('total_amt')}) FILTER (WHERE {is_received})",
        ),
    )
    households = yearly_giving.groupBy("household_id").agg(
        *aliased_columns(**_TOTAL_AGGREGATES),
        *aliased_columns(
            constituent_type=_CONSTITUENT_TYPE,
            giving_level=giving_level("max(level_amt)", settings),
            history_years="collect_list(fiscal_year) FILTER (WHERE has_history)",
            gifts="sum(gifts)",
            lifetime_amount=total("amount"),
            first_gift_dt="min(first_gift_dt)",
            last_gift_dt="max(last_gift_dt)",
            largest_gift="max(largest_gift)",
            amount_by_year="map_from_entries(collect_list(struct(fiscal_year, amount)) FILTER (WHERE gifts > 0))",
        ),
    )
    return households.select("*", *aliased_columns(donor_category=_DONOR_CATEGORY))


def classify_givers(stored_gifts: DataFrame, settings: Settings) -> DataFrame:
    """Compute type, category and level as in ``summarise_giving``, from counted gifts that are cheap to scan twice.

    Only the level depends on the fiscal year, so only its amount is shuffled per household and year.
    Gifts with a null household ID do not qualify for a level.
    """
    gifts = stored_gifts.select("*", *aliased_columns(**_ORIGIN_CONDITIONS))
    households = gifts.groupBy("household_id").agg(
        *aliased_columns(**_TOTAL_AGGREGATES, constituent_type=_CONSTITUENT_TYPE)
    )
    max_yearly_amounts = (
        gifts.filter(f"gift_dt >= {literal(settings.levels_since)}")
        .groupBy("household_id", "fiscal_year")
        .agg(*aliased_columns(level_amt="sum(total_amt)"))
        .filter(f"level_amt >= {settings.mid_level_amount}")
        .groupBy("household_id")
        .agg(*aliased_columns(level_amt="max(level_amt)"))
    )
    classification_columns = aliased_columns(
        donor_category=_DONOR_CATEGORY, giving_level=giving_level("level_amt", settings)
    )
    joined = households.join(max_yearly_amounts.hint("merge"), "household_id", "left")
    return joined.select("household_id", "constituent_type", *classification_columns)


def amount_in_year(fiscal_year: int | str) -> str:
    """Return SQL for a summarised household's total in a fiscal year, or null if it made no gifts that year."""
    return f"try_element_at(amount_by_year, {fiscal_year})"


def organisation_postals(org_addresses: DataFrame) -> DataFrame:
    """Return each organisation's minimum postal code, truncated to five characters."""
    by_organisation = org_addresses.groupBy(*aliased_columns(household_id="ext_org_id"))
    return by_organisation.agg(
        *aliased_columns(organisation_postal="left(min(postal), 5)")
    )


def build_household_info(
    giving_summary: DataFrame, attributes: DataFrame, org_addresses: DataFrame
) -> DataFrame:
    """Build the household information table from ``summarise_giving`` output and member attributes.

    Gifts with no credited party are grouped into one null-key row, which has a null category and the
    default 'General' level.
    """
    joined = giving_summary.join(attributes, "household_id", "left").join(
        organisation_postals(org_addresses), "household_id", "left"
    )
    return joined.select(
        "household_id",
        "constituent_type",
        *aliased_columns(
            donor_category="nvl2(household_id, donor_category, NULL)",
            giving_level="nvl2(household_id, giving_level, 'General')",
            monthly_partner="coalesce(monthly_partner, 'No')",
            autogiver="coalesce(autogiver, 'No')",
            postal="nullif(concat_ws('', postal, organisation_postal), '')",
        ),
        "source_code",
    )
