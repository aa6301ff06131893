"""Gift audits: exclusions, merged lines, inconsistent joins and arbitrary tie-breaks in the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import literal, aliased_columns, is_in, total
from hearthledger.functions.text import is_populated
from hearthledger.model.credit import (
    PARTY_ID,
    join_on_gift,
    find_tied_claims,
    with_household,
)
from hearthledger.model.eligibility import (
    HAS_POSITIVE_AMOUNT,
    IS_UNADJUSTED,
    business_unit_filter,
)
from hearthledger.model.gift_fact import GIFT_ID, posted_sessions
from hearthledger.model.lifecycle import NEW_DONOR, NO_HISTORY
from hearthledger.operators.joins import skew_safe_join
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.extracts import Sources
from hearthledger.sources.schemas import GIFT_KEY

# Target number of gifts per task when joining the ledger to its recognition rows and designation lines.
LEDGER_ROWS_PER_TASK = 500_000


def ledger_reconciliation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the ledger against the gift fact table, assigning a reason to every excluded gift."""
    model = GivingModel.open(spark, source_dir, settings)
    # Gift keys take far more space in a sort than in a shuffle, so size the partitions by row count.
    num_partitions = (
        model.sources["gift_details"].count() // LEDGER_ROWS_PER_TASK
        + spark.sparkContext.defaultParallelism
    )

    def repartition_by_gift(df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr(*GIFT_KEY, *columns).repartition(num_partitions, *GIFT_KEY)

    recognised_df = (
        repartition_by_gift(model.sources["gift_recognition"])
        .distinct()
        .selectExpr("*", "true AS recognised")
    )
    excluded_df = repartition_by_gift(
        model.line_totals.filter("all_lines_excluded"), "all_lines_excluded"
    )
    reported_df = model.reported_lines.groupBy("gift_id").agg(
        *aliased_columns(reported_amt=total("designation_amt"))
    )

    # The joins sort every gift, so first collapse the eligibility columns into one numeric exclusion code.
    exclusion_code_expr = f"""CASE
        WHEN ({business_unit_filter(settings)}) IS NOT TRUE THEN 1
        WHEN ({IS_UNADJUSTED}) IS NOT TRUE THEN 2
        WHEN ({HAS_POSITIVE_AMOUNT}) IS NOT TRUE THEN 3
    END"""
    ledger_df = repartition_by_gift(
        model.sources["gift_details"],
        "gift_dt",
        "gift_amt",
        f"{exclusion_code_expr} AS refusal",
    )
    ledger_df = join_on_gift(
        join_on_gift(ledger_df, recognised_df, "left"), excluded_df, "left"
    )
    ledger_df = skew_safe_join(
        ledger_df, posted_sessions(model.sources["gift_sessions"]), "session_no"
    )
    ledger_df = ledger_df.select("*", *aliased_columns(gift_id=GIFT_ID)).join(
        reported_df, "gift_id", "left"
    )

    outcome_expr = """CASE
        WHEN refusal IS NOT NULL THEN elt(refusal, 'other_unit', 'adjusted', 'no_amount')
        WHEN recognised IS NULL THEN 'no_credit'
        WHEN all_lines_excluded THEN 'excluded_account'
        WHEN av_post_dt IS NULL THEN 'unposted'
        WHEN reported_amt IS NULL THEN 'outside_window'
        ELSE 'reported'
    END"""
    return ledger_df.groupBy(
        *aliased_columns(
            fiscal_year=settings.fiscal.year_sql("gift_dt"), outcome=outcome_expr
        )
    ).agg(
        *aliased_columns(
            gifts="count(*)",
            ledger_amount=total("gift_amt"),
            reported_amount=total("reported_amt"),
        )
    )


def designation_split_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gifts whose designation lines do not reconcile or are deduplicated in the gift fact table."""
    sources = Sources(spark, source_dir, settings)
    lines_df = sources["gift_designations"]
    line_totals_df = (
        lines_df.groupBy(*lines_df.columns)
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy(*GIFT_KEY)
        .agg(
            *aliased_columns(
                line_count="sum(copies)",
                line_amount=total("des_pct_amt * copies"),
                line_pct="CAST(coalesce(sum(designation_pct * copies), 0) AS DECIMAL(18, 2))",
                repeated_lines="sum(copies - 1)",
                repeated_amount=total("des_pct_amt * (copies - 1)", "copies > 1"),
            )
        )
    )
    invalid_df = join_on_gift(sources["gift_details"], line_totals_df).filter(
        "gift_amt IS DISTINCT FROM line_amount OR line_pct != 100 OR repeated_lines > 0"
    )
    return invalid_df.select(
        "session_no", "gift_no", "gift_amt", *line_totals_df.drop(*GIFT_KEY).columns
    )


def lifecycle_link_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gifts for which the gift fact table and the lifecycle table are inconsistent when joined.

    The tables differ because the lifecycle excludes future-dated gifts and gifts without a classified account.
    """
    model = GivingModel.open(spark, source_dir, settings)
    gifts_df = model.reported_lines.groupBy(
        "gift_id", "household_id", "lifecycle_id", "gift_dt"
    ).agg(*aliased_columns(amount=total("designation_amt")))
    joined_df = skew_safe_join(
        gifts_df,
        model.lifecycle_status.select("lifecycle_id", "lifecycle_status"),
        "lifecycle_id",
    )
    first_years_df = model.counted_gifts.groupBy("household_id").agg(
        *aliased_columns(first_gift_fy="min(fiscal_year)")
    )
    problem_expr = f"""CASE
        WHEN ({is_populated("household_id")}) IS NOT TRUE THEN 'no_household'
        WHEN lifecycle_status IS NULL THEN 'no_lifecycle_row'
        WHEN lifecycle_status = '{NO_HISTORY}' THEN 'no_giving_history'
        WHEN lifecycle_status = '{NEW_DONOR}' AND first_gift_fy < {settings.fiscal.year_sql("gift_dt")}
            THEN 'new_but_gave_before'
    END"""
    return (
        skew_safe_join(joined_df, first_years_df, "household_id")
        .select(
            *gifts_df.drop("amount").columns,
            "lifecycle_status",
            *aliased_columns(problem=problem_expr),
            "amount",
        )
        .filter("problem IS NOT NULL")
    )


def credit_tie_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gifts where multiple households tie for credit and the lowest id breaks the tie.

    The other households get no credit for the gift and may appear lapsed even though they gave.
    """
    model = GivingModel.open(spark, source_dir, settings)
    tied_claims_df = find_tied_claims(model.sources["gift_recognition"])
    ties_df = (
        with_household(tied_claims_df, model.people, PARTY_ID, spread_by="gift_no")
        .groupBy(*GIFT_KEY)
        .agg(
            *aliased_columns(
                tied_households="count(DISTINCT nullif(household_id, ' '))"
            )
        )
        .filter("tied_households > 1")
    )
    return join_on_gift(model.received_gifts, ties_df).select(
        "session_no", "gift_no", "gift_dt", "amount", "household_id", "tied_households"
    )


def programme_keying_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise programme mismatches between gift lines and fund accounts, by fund and entered programme.

    Donor categories are derived from the account, and underwriters from the line. ``mismatch`` is
    'category' if their categories (publication, radio or institute) differ, 'underwriting' if only one
    is underwriting, or 'both'. Only eligible lines with a programme on both sides are included.
    """

    def build_category_expr(programme_col: str) -> str:
        return f"""CASE WHEN {is_in(programme_col, settings.publication_programmes)} THEN 'publication'
                        WHEN {is_in(programme_col, settings.radio_programmes)} THEN 'radio' ELSE 'institute' END"""

    model = GivingModel.open(spark, source_dir, settings)
    underwriting_literal = literal(settings.underwriting_programme)
    line_totals_df = (
        model.eligible_lines.filter(is_populated("designation_type"))
        .groupBy("designation", "designation_type")
        .agg(
            *aliased_columns(
                line_count="count(*)",
                amount=total("designation_amt"),
                latest_session_no="max(session_no)",
            )
        )
    )
    accounts_df = model.sources["account_master"].filter(is_populated("av_inst_type"))
    category_cols = aliased_columns(
        categories=f"collect_set({build_category_expr('av_inst_type')})"
    )
    funds_df = accounts_df.groupBy("designation").agg(
        *category_cols,
        *aliased_columns(underwriting=f"any(av_inst_type = {underwriting_literal})"),
    )
    category_mismatch = (
        f"NOT array_contains(categories, {build_category_expr('designation_type')})"
    )
    underwriting_mismatch = (
        f"underwriting != (designation_type = {underwriting_literal})"
    )
    mismatch_expr = f"if({category_mismatch}, if({underwriting_mismatch}, 'both', 'category'), if({underwriting_mismatch}, 'underwriting', NULL))"
    compared_df = line_totals_df.join(funds_df, "designation").select(
        *line_totals_df.columns, *aliased_columns(mismatch=mismatch_expr)
    )
    return compared_df.filter("mismatch IS NOT NULL")


def posting_delays(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report gift posting delays and the amount posted after year-end for each fiscal year.

    The gift fact table contains only posted gifts, so this shows how soon a year's figures are final.
    Percentiles are exact and use one counter per distinct delay in days.
    """
    model = GivingModel.open(spark, source_dir, settings)
    received_df = model.cash_gifts.filter(f"gift_dt <= {literal(settings.as_of)}")
    delay_expr = "datediff(av_post_dt, gift_dt)"
    posted_after_close = f"{settings.fiscal.year_sql('av_post_dt')} > fiscal_year"
    return (
        skew_safe_join(
            received_df, posted_sessions(model.sources["gift_sessions"]), "session_no"
        )
        .groupBy("fiscal_year")
        .agg(
            *aliased_columns(
                gifts="count(*)",
                unposted_gifts="count_if(av_post_dt IS NULL)",
                median_days=f"percentile({delay_expr}, 0.5)",
                p95_days=f"percentile({delay_expr}, 0.95)",
                gifts_after_close=f"count_if({posted_after_close})",
                amount_after_close=total("gift_amt_entry", posted_after_close),
            )
        )
    )
