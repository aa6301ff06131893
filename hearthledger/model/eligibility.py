"""Which gifts, and which of their designation lines, count as giving.

A gift counts if it is the office's own, was not replaced by a correction and brought in money. A line
counts once for each account row of its designation outside the excluded class, or once if it has no
account. A gift without lines counts; a gift whose lines are all excluded does not.

The rule comes in two grains. Jobs that report on lines use ``account_lines``. All others use
``with_line_totals``, which adds the lines up before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import literal, aliased_columns, is_in
from hearthledger.model.credit import join_on_gift
from hearthledger.operators.joins import skew_safe_join
from hearthledger.settings import Settings
from hearthledger.sources.schemas import GIFT_KEY

IS_UNADJUSTED = "adjustment_flg = 'N'"
HAS_POSITIVE_AMOUNT = "gift_amt_entry > 0"

AMOUNT_COLUMNS = (
    "total_amt",
    "positive_amt",
    "publication_amt",
    "radio_amt",
    "institute_amt",
)

COUNTED_GIFT_COLUMNS = (
    "session_no",
    "gift_no",
    "gift_dt",
    "fiscal_year",
    "sa_id_type",
    "donor_id",
    "household_id",
    "classified",
    "underwriting",
    *AMOUNT_COLUMNS,
)

# How a line stands by its best account. Lifecycle, first gifts and the gift table all ask only for a
# gift's best standing, so a job that combines them shuffles the lines for it once.
_EXCLUDED, _UNCLASSIFIED, _CLASSIFIED = range(3)


def business_unit_filter(settings: Settings) -> str:
    return f"business_unit = {literal(settings.business_unit)} AND institution = {literal(settings.institution)}"


def _account_class_filter(settings: Settings) -> str:
    return f"av_fasb_type IS DISTINCT FROM {literal(settings.excluded_account_class)}"


def cash_gifts(gift_details: DataFrame, settings: Settings) -> DataFrame:
    """The office's own unadjusted gifts that brought in money, with their fiscal year."""
    gifts = gift_details.filter(
        f"{business_unit_filter(settings)} AND {IS_UNADJUSTED} AND {HAS_POSITIVE_AMOUNT}"
    )
    return gifts.select(
        "*", *aliased_columns(fiscal_year=settings.fiscal.year_sql("gift_dt"))
    )


def line_totals(
    designations: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """One row per gift that has lines, with what its counted lines add up to.

    Amounts are null where no line has one. ``classified`` tells whether a line has an account of a
    known class, and ``underwriting`` whether one is keyed to the underwriting programme.
    """
    counted_class = _account_class_filter(settings)
    funds = accounts.groupBy("designation").agg(
        *aliased_columns(
            standing=f"max(if({counted_class}, nvl2(av_fasb_type, {_CLASSIFIED}, {_UNCLASSIFIED}), {_EXCLUDED}))",
            counted_accounts=f"int(count_if({counted_class}))",
            publication=f"bool_or({is_in('av_inst_type', settings.publication_programmes)})",
            radio=f"bool_or({is_in('av_inst_type', settings.radio_programmes)})",
        )
    )
    standing = f"coalesce(standing, {_UNCLASSIFIED})"
    counts = f"{standing} != {_EXCLUDED}"
    institute = (
        "designation IS NOT NULL AND publication IS NOT TRUE AND radio IS NOT TRUE"
    )

    def amount(condition: str) -> str:
        return f"sum(des_pct_amt * coalesce(counted_accounts, 1)) FILTER (WHERE {counts} AND {condition})"

    return (
        skew_safe_join(
            designations, funds.filter("designation IS NOT NULL"), "designation"
        )
        .groupBy(*GIFT_KEY)
        .agg(
            *aliased_columns(
                all_lines_excluded=f"max({standing}) = {_EXCLUDED}",
                classified=f"max({standing}) = {_CLASSIFIED}",
                underwriting=f"bool_or({counts} AND av_inst_type = {literal(settings.underwriting_programme)})",
                total_amt=amount("true"),
                positive_amt=amount("des_pct_amt > 0"),
                publication_amt=amount("publication"),
                radio_amt=amount("radio"),
                institute_amt=amount(institute),
            )
        )
    )


def with_line_totals(gifts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the ``line_totals`` to gifts, and drop those whose lines are all excluded."""
    return join_on_gift(gifts, totals, "left").filter("all_lines_excluded IS NOT TRUE")


def pack_amounts(gifts: DataFrame) -> DataFrame:
    """Put the ``AMOUNTS`` into one exact text for a shuffle, where each would take 24 bytes even if null."""
    texts = ", ".join(f"coalesce(string({name}), '')" for name in AMOUNT_COLUMNS)
    return gifts.select(
        "*", *aliased_columns(_amounts=f"concat_ws(',', {texts})")
    ).drop(*AMOUNT_COLUMNS)


def unpack_amounts(gifts: DataFrame) -> DataFrame:
    """Undo ``pack_amounts``."""
    amounts = {
        name: f"CAST(nullif(_texts[{place}], '') AS DECIMAL(38, 2))"
        for place, name in enumerate(AMOUNT_COLUMNS)
    }
    split = gifts.select("*", *aliased_columns(_texts="split(_amounts, ',')"))
    return split.select("*", *aliased_columns(**amounts)).drop("_amounts", "_texts")


def account_lines(
    designations: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """One row per line and counted account row, with the account's class."""
    classes = accounts.filter("designation IS NOT NULL").select(
        "designation", "av_fasb_type"
    )
    lines = designations.withColumnsRenamed(
        {"av_inst_type": "designation_type", "des_pct_amt": "designation_amt"}
    )
    return skew_safe_join(lines, classes, "designation").filter(
        _account_class_filter(settings)
    )


def with_empty_lines(
    lines: DataFrame, gifts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Add one line of nulls for each of ``gifts`` that has no row in the ``line_totals``.

    Lines can then look up their gift in an inner join, which can be split when one gift has very
    many lines. An outer join from the gift's side could not.
    """
    undesignated = join_on_gift(gifts, totals, "left").filter(
        "all_lines_excluded IS NULL"
    )
    return lines.unionByName(undesignated.select(*GIFT_KEY), allowMissingColumns=True)
