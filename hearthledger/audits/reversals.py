"""Audit of gifts that the warehouse still counts after a correction or refund has reversed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import literal, aliased_columns
from hearthledger.model.credit import join_on_gift
from hearthledger.model.eligibility import IS_UNADJUSTED, business_unit_filter
from hearthledger.operators.joins import skew_safe_join
from hearthledger.operators.running import add_range_buckets, add_running_totals
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.schemas import GIFT_KEY
from hearthledger.sources.scratch import stage

_GIFT_COLUMNS = ["session_no", "gift_no", "household_id", "fiscal_year", "amount"]
_HOUSEHOLD_YEAR_KEY = ["household_id", "fiscal_year"]
_REFUND_MATCH_KEY = ["household_id", "entered"]
_ENTRY_ORDER = ["gift_dt", "is_refund", "gift_no"]


def reversed_gifts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match corrections and refunds to the gifts they reverse, and flag household-years with no gifts left.

    A gift is replaced if its number recurs in a later session, regardless of its flags. A refund reverses
    the household's most recent prior gift of the same amount that has not already been reversed.
    """
    model = GivingModel.open(spark, source_dir, settings)
    ledger_df = model.sources["gift_details"]
    latest_sessions_df = ledger_df.groupBy("gift_no").agg(
        *aliased_columns(latest_session="max(session_no)", entries="count(*)")
    )
    received_df = join_on_gift(
        model.received_gifts, model.cash_gifts.select(*GIFT_KEY, "gift_amt_entry")
    )
    refund_filter = f"{business_unit_filter(settings)} AND {IS_UNADJUSTED} AND gift_amt_entry < 0 AND gift_dt <= {literal(settings.as_of)}"
    gifts_and_refunds_df = received_df.unionByName(
        model.credited(ledger_df.filter(refund_filter)), allowMissingColumns=True
    )
    derived_cols = aliased_columns(
        is_refund="gift_amt_entry < 0",
        entered="abs(gift_amt_entry)",
        replaced_in="nullif(latest_session, session_no)",
    )
    entries_df = stage(
        skew_safe_join(
            gifts_and_refunds_df, latest_sessions_df.filter("entries > 1"), "gift_no"
        ).select(*_GIFT_COLUMNS, "gift_dt", *derived_cols)
    )

    gifts_df = entries_df.filter("NOT is_refund")
    correction_cols = aliased_columns(
        reason="'replaced'", by_session_no="replaced_in", by_gift_no="gift_no"
    )
    replaced_df = gifts_df.filter("replaced_in IS NOT NULL").select(
        *_GIFT_COLUMNS, *correction_cols
    )
    reversed_df = stage(
        replaced_df.unionByName(
            _match_refunds(entries_df.filter("replaced_in IS NULL"))
        )
    )

    count_deltas_df = gifts_df.select(
        *_HOUSEHOLD_YEAR_KEY, *aliased_columns(step="1")
    ).unionByName(reversed_df.select(*_HOUSEHOLD_YEAR_KEY, *aliased_columns(step="-1")))
    return skew_safe_join(
        reversed_df,
        count_deltas_df.groupBy(*_HOUSEHOLD_YEAR_KEY).agg(
            *aliased_columns(year_lost="sum(step) = 0")
        ),
        _HOUSEHOLD_YEAR_KEY,
    )


def _match_refunds(entries_df: DataFrame) -> DataFrame:
    """Match refunds to gifts in LIFO order without iterating over each household's entries.

    Entries with the same household and amount act as a stack: gifts push and refunds pop. A running sum
    gives each entry's stack depth, and a refund reverses the previous entry at the same depth.
    """
    candidates_df = skew_safe_join(
        entries_df,
        entries_df.filter("is_refund").select(*_REFUND_MATCH_KEY).dropna().distinct(),
        _REFUND_MATCH_KEY,
        "left_semi",
    )
    depth_deltas = {"height": "if(is_refund, -1, 1)"}
    running_totals_df = add_running_totals(
        add_range_buckets(candidates_df, [*_REFUND_MATCH_KEY, *_ENTRY_ORDER]),
        _REFUND_MATCH_KEY,
        _ENTRY_ORDER,
        "_range",
        depth_deltas,
    ).drop("_range")
    depths_df = running_totals_df.select(
        "*",
        *aliased_columns(
            level="height + int(is_refund)", gift=f"struct({', '.join(_GIFT_COLUMNS)})"
        ),
    )
    depth_key = [*_REFUND_MATCH_KEY, "level"]
    paired_df = add_running_totals(
        add_range_buckets(depths_df, [*depth_key, *_ENTRY_ORDER]),
        depth_key,
        _ENTRY_ORDER,
        "_range",
        {},
        {"undone": "gift"},
    )
    refund_cols = aliased_columns(
        reason="'refunded'", by_session_no="session_no", by_gift_no="gift_no"
    )
    return paired_df.filter("is_refund AND undone IS NOT NULL").select(
        "undone.*", *refund_cols
    )
