"""Attribution of each gift to a single party and that party's household.

A gift may recognise several parties. A full share takes precedence over a partial one, then a person
('P') over an organisation ('O'). This credits a gift made through a fund or company to the individual
donor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import aliased_columns, sort_key
from hearthledger.functions.text import blank_to_null, descending_sort_key
from hearthledger.operators.joins import skew_safe_join
from hearthledger.operators.ranking import first_per_group
from hearthledger.sources.schemas import GIFT_KEY

# A row's person ID if present, otherwise its organisation ID.
PARTY_ID = f"coalesce({blank_to_null('emplid')}, nullif(ext_org_id, ''))"

# Number of salt values for rows whose join key is a blank person ID.
_BLANK_KEY_SALTS = 1_024

_PARTIAL_SHARE = "NOT (recognition_pct <=> 100)"

# Sort orders that rank a gift's recognition rows by precedence.
_CLAIM_ORDER = (
    _PARTIAL_SHARE,
    "sa_id_type DESC NULLS FIRST",
    "recognition_type NULLS LAST",
)
_PRECEDENCE_ORDER = (*_CLAIM_ORDER, "emplid NULLS LAST", "ext_org_id NULLS LAST")
# Equivalent ascending sort keys for use in aggregates. PRECEDENCE_KEY adds the IDs as tie-breakers.
CLAIM_KEY = f"struct({_PARTIAL_SHARE}, {descending_sort_key('sa_id_type')}, {sort_key('recognition_type')})"
PRECEDENCE_KEY = f"struct({CLAIM_KEY}, {sort_key('emplid', 'ext_org_id')})"


def join_on_gift(gifts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join two tables on the gift key.

    Both sides grow with the ledger, so neither is broadcast, and chained joins reuse the same shuffle.
    """
    return gifts.join(other.hint("merge"), GIFT_KEY, how)


def join_rows_to_gifts(df: DataFrame, gifts: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``gifts`` on the gift key, handling skew from gifts with many rows."""
    return skew_safe_join(df, gifts.hint("merge"), GIFT_KEY, "inner")


def select_winning_claims(recognition: DataFrame) -> DataFrame:
    """Return the highest-precedence recognition row for each gift."""
    return first_per_group(recognition, GIFT_KEY, _PRECEDENCE_ORDER)


def with_donor(gifts: DataFrame, recognition: DataFrame) -> DataFrame:
    """Add the credited party to each gift, dropping gifts with no recognition rows."""
    credits = select_winning_claims(recognition)
    return join_on_gift(
        gifts,
        credits.select(
            *GIFT_KEY, "emplid", "sa_id_type", *aliased_columns(donor_id=PARTY_ID)
        ),
    )


def find_tied_claims(recognition: DataFrame) -> DataFrame:
    """Return recognition rows tied for the top rank within their gift, before tie-breaking by ID."""
    partition_clause = f"PARTITION BY {', '.join(GIFT_KEY)}"
    ranked = recognition.select(
        "*",
        *aliased_columns(
            _rank=f"rank() OVER ({partition_clause} ORDER BY {', '.join(_CLAIM_ORDER)})"
        ),
    )
    top_ranked = ranked.filter("_rank = 1").select(
        "*", *aliased_columns(_claims=f"count(*) OVER ({partition_clause})")
    )
    return top_ranked.filter("_claims > 1").select(*recognition.columns)


def with_household(
    df: DataFrame,
    people: DataFrame,
    fallback_expr: str = "donor_id",
    spread_by: str | None = None,
) -> DataFrame:
    """Look up ``household_id`` by ``emplid``, using ``fallback_expr`` when there is none.

    All organisation rows share the same blank ``emplid``, which skews the join. On its own, the join
    splits those rows only once they reach hundreds of compressed megabytes. Passing ``spread_by`` salts
    them by that column, distributing them evenly at any size. A person with a blank ID still matches.
    """
    households = people.selectExpr("emplid", "household_id AS _household_id")
    join_keys = ["emplid"]
    if spread_by is not None:
        salt_count = f"nvl2({blank_to_null('emplid')}, 1, {_BLANK_KEY_SALTS})"
        df = df.select(
            "*", *aliased_columns(_lane=f"pmod(hash({spread_by}), {salt_count})")
        )
        households = households.selectExpr(
            "*", f"explode(sequence(0, {salt_count} - 1)) AS _lane"
        )
        join_keys.append("_lane")
    joined = skew_safe_join(df, households, join_keys).drop("_lane")
    return joined.select(
        "*", *aliased_columns(household_id=f"coalesce(_household_id, {fallback_expr})")
    ).drop("_household_id")
