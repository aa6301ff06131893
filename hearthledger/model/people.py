"""Person records, the household key shared by spouses, and household rollups of member attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import literal, aliased_columns, is_in, yes_no
from hearthledger.functions.text import matches
from hearthledger.operators.joins import skew_safe_join
from hearthledger.settings import Settings

# Person summary columns in output order, mapped to their declared width (None for non-string columns).
SUMMARY_COLUMNS = {
    "emplid": 11,
    "household_id": 22,
    "state": 6,
    "postal": 5,
    "country": 3,
    "territory": None,
    "birthdate": None,
    "age": None,
    "gender": 1,
    "marital_status": 1,
    "spouse_emplid": 11,
    "dt_of_death": None,
    "constituent_types": 10,
    "service_indicators": 200,
    "involvement_codes": 200,
    "source_code": 12,
}

# Flag column to involvement code mapping for the two recurring giving programmes.
PARTNER_CODES = {"monthly_partner": "MPP", "autogiver": "AGD"}

HOUSEHOLD_ATTRIBUTES = (
    "members",
    *PARTNER_CODES,
    "postal",
    "source_code",
    "territory",
    "last_death_fy",
)


def spouse_links(relationships: DataFrame, settings: Settings) -> DataFrame:
    """Return active spouse or partner relationships, including duplicates."""
    is_spouse = is_in("people_relation", settings.spouse_relations)
    return relationships.filter(f"eff_status = 'A' AND {is_spouse}").select(
        "emplid", "emplid_related"
    )


def _address_with_fallback(field: str) -> str:
    """Return SQL for an address field, using the secondary address if the primary field and street are blank."""
    return f"if(address1 = ' ' AND {field} = ' ', {field}_other, {field})"


def build_person_info(
    personal_data: DataFrame, relationships: DataFrame, settings: Settings
) -> DataFrame:
    """Build one row per person with household key, resolved address and age.

    The key concatenates the person and spouse IDs in sorted order, so reciprocal relationships produce
    the same key. If there are several spouses, the lowest ID is used. Trimming reduces the key to the
    person's own ID when the spouse ID is blank. Age is rounded to the nearest year.
    """
    spouses = (
        spouse_links(relationships, settings)
        .groupBy("emplid")
        .agg(*aliased_columns(spouse_emplid="min(emplid_related)"))
    )
    couple_key = (
        "concat(least(emplid, spouse_emplid), '-', greatest(emplid, spouse_emplid))"
    )
    return personal_data.join(spouses, "emplid", "left").select(
        "emplid",
        "spouse_emplid",
        "address1",
        "birthdate",
        "dt_of_death",
        "source_code",
        *aliased_columns(
            household_id=f"nullif(trim(LEADING ' -' FROM nvl2(spouse_emplid, {couple_key}, emplid)), '')",
            state=_address_with_fallback("state"),
            postal=f"left({_address_with_fallback('postal')}, 5)",
            country=_address_with_fallback("country"),
            age=f"int(round(months_between({literal(settings.as_of)}, birthdate) / 12))",
            gender="sex",
            marital_status="mar_status",
        ),
    )


def with_territory(people: DataFrame, zip_territories: DataFrame) -> DataFrame:
    """Add the numeric territory for each person's postal code.

    If a postal code in use has multiple territory rows, the job fails instead of picking one arbitrarily.
    """
    territory_number = f"if({matches('territory_code', '[0-9]{1,9}')}, try_cast(territory_code AS INT), NULL)"
    territories = (
        zip_territories.filter("zip IS NOT NULL")
        .groupBy(*aliased_columns(postal="zip"))
        .agg(*aliased_columns(_listed="count(*)", _number=f"min({territory_number})"))
    )
    duplicate_error = (
        "raise_error(concat('postal code ', postal, ' has several territory rows'))"
    )
    joined = skew_safe_join(people, territories, "postal")
    return joined.select(
        *people.columns,
        *aliased_columns(territory=f"if(_listed > 1, {duplicate_error}, _number)"),
    )


def with_partner_codes(people: DataFrame, person_codes: DataFrame) -> DataFrame:
    """Add a flag per recurring giving programme for whether the person has an involvement with no end date."""
    is_open_involvement = "code_set = 'INVOLVEMENT' AND end_dt IS NULL"
    enrolment_flags = (
        person_codes.filter(
            f"{is_open_involvement} AND {is_in('code', PARTNER_CODES.values())}"
        )
        .groupBy("emplid")
        .agg(
            *aliased_columns(
                **{
                    flag: f"bool_or(code = {literal(code)})"
                    for flag, code in PARTNER_CODES.items()
                }
            )
        )
    )
    return people.join(enrolment_flags, "emplid", "left")


def summarise_people(
    people_with_territory: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Join people to their code lists and select the person summary columns."""
    return people_with_territory.join(code_lists, "emplid", "left").select(
        *SUMMARY_COLUMNS
    )


def roll_up_households(
    people: DataFrame, attributes: Sequence[str], settings: Settings
) -> DataFrame:
    """Aggregate people to one row per household with the requested attributes.

    Postal code, source and territory each take the first non-null value in member ID order.
    ``last_death_fy`` is set only if every member has died. ``age`` is that of the oldest living member.
    """

    def first_non_null(column: str) -> str:
        return f"min_by({column}, emplid) FILTER (WHERE {column} IS NOT NULL)"

    last_death_fy = settings.fiscal.year_sql("max(dt_of_death)")
    aggregate_exprs = {
        "members": "count(*)",
        "last_death_fy": f"if(count(dt_of_death) = count(*), {last_death_fy}, NULL)",
        "age": "max(age) FILTER (WHERE age >= 0 AND dt_of_death IS NULL)",
        **{flag: yes_no(f"bool_or({flag})") for flag in PARTNER_CODES},
        **{
            column: first_non_null(column)
            for column in ("postal", "source_code", "territory")
        },
    }
    selected_aggregates = aliased_columns(
        **{name: aggregate_exprs[name] for name in attributes}
    )
    return (
        people.filter("household_id IS NOT NULL")
        .groupBy("household_id")
        .agg(*selected_aggregates)
    )
