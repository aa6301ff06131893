"""Audits of household membership and portfolio assignments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hearthledger.functions.expressions import literal, aliased_columns
from hearthledger.functions.text import (
    is_populated,
    is_mailable_postal,
    normalise_street,
)
from hearthledger.model.assignments import active
from hearthledger.model.people import SUMMARY_COLUMNS, build_person_info, spouse_links
from hearthledger.operators.joins import skew_safe_join
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.extracts import Sources


def person_summary_width_check(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find person summary values that exceed the declared database column widths."""
    summary_df = GivingModel.open(spark, source_dir, settings).person_summary
    stack_args = [
        f"'{column}', {width}, length({column})"
        for column, width in SUMMARY_COLUMNS.items()
        if width
    ]
    unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, declared_width, actual_length)"
    return summary_df.selectExpr("emplid", unpivot_expr).filter(
        "actual_length > declared_width"
    )


def spouse_link_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find spouse links that do not resolve two people to the same household, with the reason."""
    model = GivingModel.open(spark, source_dir, settings)
    link_key = ["emplid", "emplid_related"]
    links_df = (
        spouse_links(model.sources["crm_relationships"], settings)
        .groupBy(*link_key)
        .agg(*aliased_columns(link_rows="count(*)"))
    )
    reverse_links_df = links_df.select(
        *aliased_columns(
            emplid="emplid_related", emplid_related="emplid", back_rows="link_rows"
        )
    )
    owners_df = model.people.select(
        "emplid", "household_id", *aliased_columns(owner_known="true")
    )
    spouses_df = model.people.select(
        *aliased_columns(
            emplid_related="emplid",
            spouse_household="household_id",
            spouse_known="true",
        )
    )
    problem_expr = """CASE
        WHEN owner_known IS NULL THEN 'unknown_owner'
        WHEN coalesce(emplid_related, '') IN ('', ' ') THEN 'missing_spouse'
        WHEN emplid = emplid_related THEN 'self_link'
        WHEN spouse_known IS NULL THEN 'unknown_spouse'
        WHEN back_rows IS NULL THEN 'one_sided'
        WHEN household_id IS DISTINCT FROM spouse_household THEN 'split_household'
    END"""
    joined_df = skew_safe_join(
        skew_safe_join(
            links_df.join(reverse_links_df, link_key, "left"), owners_df, "emplid"
        ),
        spouses_df,
        "emplid_related",
    )
    return joined_df.select(
        *link_key, *aliased_columns(problem=problem_expr), "link_rows", "household_id"
    ).filter("problem IS NOT NULL")


def shared_address_households(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find households that share an address, a sign of missing spouse links that inflate donor counts."""
    sources = Sources(spark, source_dir, settings)
    address_key = ["postal", "street"]
    residents_df = (
        build_person_info(
            sources["crm_personal_data"], sources["crm_relationships"], settings
        )
        .filter(
            f"dt_of_death IS NULL AND {is_mailable_postal('postal')} AND household_id IS NOT NULL"
        )
        .groupBy(
            "postal",
            *aliased_columns(street=normalise_street("address1")),
            "household_id",
        )
        .agg(*aliased_columns(people="count(*)"))
        .filter("street != ''")
    )
    household_counts_df = residents_df.groupBy(*address_key).agg(
        *aliased_columns(households_at_address="count(*)")
    )
    return skew_safe_join(
        residents_df,
        household_counts_df.filter("households_at_address > 1"),
        address_key,
        "inner",
    )


def household_key_changes(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    since: date | None = None,
) -> DataFrame:
    """Map previous household keys to current ones so that stored reports keep their history.

    Previous keys are reconstructed as of ``since``, which defaults to the day before the last complete
    fiscal year began. A link whose status changed after that date is assumed to have had the opposite status.
    """
    model = GivingModel.open(spark, source_dir, settings)
    since = since or settings.fiscal.last_day(settings.last_complete_fy - 1)
    previous_status_expr = f"if(status_dt > {literal(since)}, translate(eff_status, 'AI', 'IA'), eff_status)"
    previous_links_df = model.sources["crm_relationships"].withColumn(
        "eff_status", expr(previous_status_expr)
    )
    return key_changes(
        build_person_info(
            model.sources["crm_personal_data"], previous_links_df, settings
        ),
        model.people,
    )


def key_changes(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare household keys between two snapshots, such as two stored person summaries."""
    key_mapping_df = (
        previous_df.selectExpr("emplid", "household_id AS old_household_id")
        .join(
            current_df.selectExpr("emplid", "household_id AS new_household_id"),
            "emplid",
        )
        .dropna()
        .groupBy("old_household_id", "new_household_id")
        .agg(*aliased_columns(people="count(*)"))
    )
    flagged_df = key_mapping_df.select(
        "*",
        *aliased_columns(
            split="count(*) OVER (PARTITION BY old_household_id) > 1",
            merged="count(*) OVER (PARTITION BY new_household_id) > 1",
        ),
    )
    change_kind_expr = (
        "if(split, if(merged, 'regrouped', 'split'), if(merged, 'merged', 'renamed'))"
    )
    return flagged_df.filter("old_household_id != new_household_id").select(
        *key_mapping_df.columns, *aliased_columns(change_kind=change_kind_expr)
    )


def assignment_conflicts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find households with multiple active representatives, which the one-row-per-household table masks."""
    model = GivingModel.open(spark, source_dir, settings)
    assignments_df = (
        active(model.assignment_periods)
        .filter(f"staff_id IS NOT NULL AND {is_populated('household_id')}")
        .groupBy("household_id", "staff_id")
        .agg(
            *aliased_columns(
                purposes="array_join(sort_array(collect_set(purpose_cd)), ',')",
                since_dt="min(start_dt)",
            )
        )
    )
    conflicts_df = (
        assignments_df.groupBy("household_id")
        .agg(*aliased_columns(representatives="count(*)"))
        .filter("representatives > 1")
        .join(model.holdings.withColumnRenamed("staff_id", "holder"), "household_id")
    )
    return skew_safe_join(assignments_df, conflicts_df, "household_id", "inner").select(
        "household_id",
        "staff_id",
        "representatives",
        "purposes",
        "since_dt",
        *aliased_columns(chosen="staff_id <=> holder"),
    )
