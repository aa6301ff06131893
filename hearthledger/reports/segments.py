"""Donor household profiling and segmentation for appeal selection and planning."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import (
    literal,
    as_money,
    aliased_columns,
    safe_divide,
    total,
)
from hearthledger.model.history import rfm_measures
from hearthledger.model.households import amount_in_year
from hearthledger.model.lifecycle import UNCLASSIFIED, deceased_before, status_in_year
from hearthledger.model.people import PARTNER_CODES
from hearthledger.operators.histograms import (
    add_cumulative_weights,
    summarise_with_median,
)
from hearthledger.operators.running import add_running_totals
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.scratch import stage

CUBE_ATTRIBUTES = (
    "constituent_type",
    "donor_category",
    "giving_level",
    "lifecycle_status",
)

RFM_LEVELS = 5
# Ranking expression for each score, defined so that higher values are better.
_RFM_SCORE_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "gifts",
    "monetary_score": "amount",
}


def _get_current_household_attributes(
    model: GivingModel, *attributes: str
) -> DataFrame:
    """Return known donor households with the requested attributes and their anchor-year lifecycle status.

    ``lifecycle_status`` and ``household_deceased`` are null for a household without lifecycle history.
    """
    anchor_fy = f"int({literal(model.anchor.anchor_fy)})"
    return (
        model.known_givers.join(
            model.attributes("last_death_fy", *attributes), "household_id", "left"
        )
        .select("*", *aliased_columns(lifecycle_status=status_in_year(anchor_fy)))
        .select(
            "*",
            *aliased_columns(
                household_deceased=f"nvl2(lifecycle_status, {deceased_before(anchor_fy)}, NULL)"
            ),
        )
    )


def household_profile(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one denormalised row per donor household, so reports and models only need to import one table."""
    model = GivingModel.open(spark, source_dir, settings)
    most_frequent_sources = (
        model.sourced_gifts.groupBy("household_id", "gift_source")
        .agg(*aliased_columns(uses="count(*)"))
        .groupBy("household_id")
        .agg(
            *aliased_columns(
                usual_source="min_by(gift_source, struct(-uses, gift_source))"
            )
        )
    )
    profile = (
        _get_current_household_attributes(model, *PARTNER_CODES, "members", "territory")
        .join(model.holdings, "household_id", "left")
        .join(most_frequent_sources, "household_id", "left")
        .select(
            "household_id",
            "constituent_type",
            "donor_category",
            "giving_level",
            *aliased_columns(
                **{flag: f"coalesce({flag}, 'No')" for flag in PARTNER_CODES}
            ),
            "members",
            "territory",
            "staff_id",
            "lifecycle_status",
            "household_deceased",
            "gifts",
            "lifetime_amount",
            *aliased_columns(
                last_year_amount=as_money(amount_in_year(settings.last_complete_fy)),
                this_year_amount=as_money(amount_in_year(settings.current_fy)),
            ),
            "first_gift_dt",
            "last_gift_dt",
            "largest_gift",
            "usual_source",
        )
    )
    return model.warehouse.table("household_profile").replace(profile).read()


def segment_cube(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube of household counts and last year's revenue by type, category, level and lifecycle status.

    Households are pre-aggregated into a histogram of amounts, which is rolled up over all 16 grouping sets
    and used to compute the exact median of each cell.
    """
    households = _get_current_household_attributes(
        GivingModel.open(spark, source_dir, settings), "monthly_partner"
    )
    base_histogram = (
        households.fillna(UNCLASSIFIED, ["lifecycle_status"])
        .groupBy(
            *CUBE_ATTRIBUTES,
            *aliased_columns(given=amount_in_year(settings.last_complete_fy)),
        )
        .agg(
            *aliased_columns(
                households="count(*)", partners="count_if(monthly_partner = 'Yes')"
            )
        )
    )
    sizes = range(len(CUBE_ATTRIBUTES) + 1)
    grouping_sets = [
        [*subset, "given"]
        for size in sizes
        for subset in combinations(CUBE_ATTRIBUTES, size)
    ]
    histogram = (
        base_histogram.groupingSets(grouping_sets, *CUBE_ATTRIBUTES, "given")
        .agg(*aliased_columns(households="sum(households)", partners="sum(partners)"))
        .fillna("All", list(CUBE_ATTRIBUTES))
        .select("*", *aliased_columns(givers="nvl2(given, households, 0)"))
    )
    cube = summarise_with_median(
        histogram,
        CUBE_ATTRIBUTES,
        "given",
        "givers",
        households="sum(households)",
        monthly_partners="sum(partners)",
        givers="sum(givers)",
        amount=total("given * givers"),
    )
    return cube.withColumnRenamed("median", "median_amount")


def rfm_scores(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each donor household from 1 to 5 on recency, frequency and monetary value.

    Scores are exact quintiles based on the number of strictly lower-ranked households, so ties get the
    same score. The lower bound of each quintile is computed from histograms (at most 15 values in total),
    and households are compared against these thresholds to avoid a global sort.
    """
    households = stage(
        rfm_measures(
            GivingModel.open(spark, source_dir, settings).received_gifts, settings
        )
    )
    stack_args = ", ".join(
        f"'{score}', {as_money(rank_expr)}"
        for score, rank_expr in _RFM_SCORE_EXPRESSIONS.items()
    )
    histogram = (
        households.selectExpr(
            f"stack({len(_RFM_SCORE_EXPRESSIONS)}, {stack_args}) AS (score, merit)"
        )
        .groupBy("score", "merit")
        .agg(*aliased_columns(households="count(*)"))
    )
    thresholds = (
        add_cumulative_weights(histogram, ["score"], "merit", "households")
        .groupBy(
            "score",
            *aliased_columns(
                level=f"1 + {RFM_LEVELS} * (at_or_below - households) DIV population"
            ),
        )
        .agg(*aliased_columns(lowest="min(merit)"))
        .collect()
    )

    def build_score_expr(score: str) -> str:
        rank_expr = _RFM_SCORE_EXPRESSIONS[score]
        level_exprs = [
            f"if({rank_expr} >= {literal(row.lowest)}, {row.level}, 1)"
            for row in thresholds
            if row.score == score
        ]
        return f"array_max(array({', '.join(['1', *level_exprs])}))"

    return households.select(
        "*",
        *aliased_columns(
            **{score: build_score_expr(score) for score in _RFM_SCORE_EXPRESSIONS}
        ),
    )


def territory_penetration(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count known living households that gave last year or have a representative, by territory and age band."""
    model = GivingModel.open(spark, source_dir, settings)
    year = settings.last_complete_fy
    fiscal = settings.fiscal
    last_year_totals = (
        model.received_gifts.filter(
            f"gift_dt BETWEEN {literal(fiscal.first_day(year))} AND {literal(fiscal.last_day(year))}"
        )
        .groupBy("household_id")
        .agg(*aliased_columns(given=total("amount")))
    )
    return (
        model.attributes("territory", "age", "last_death_fy")
        .filter("last_death_fy IS NULL")
        .join(last_year_totals, "household_id", "left")
        .join(model.household_assignments, "household_id", "left")
        .groupBy("territory", *aliased_columns(age_decade="age - age % 10"))
        .agg(
            *aliased_columns(
                households="count(*)",
                givers="count(given)",
                amount=total("given"),
                assigned="count(purpose_cd)",
                penetration=safe_divide("count(given)", "count(*)"),
            )
        )
    )


def appeal_holdout_sample(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    seed: int = 0,
    percent: int = 10,
) -> DataFrame:
    """Draw a deterministic holdout sample of living households, stratified by lifecycle status and giving level.

    Each stratum is ordered by a hash of the seed and household ID, and exactly the first ``percent`` percent
    (rounded down) is held out. The hash's leading bits split large strata into evenly sized blocks.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    strata_cols = ["lifecycle_status", "giving_level"]
    living_households = _get_current_household_attributes(
        GivingModel.open(spark, source_dir, settings)
    ).filter("household_deceased = 'No'")
    hashed_households = stage(
        living_households.select(
            "household_id",
            *strata_cols,
            *aliased_columns(lot=f"xxhash64({literal(seed)}, household_id)"),
        )
    )
    ranked_households = add_running_totals(
        hashed_households,
        strata_cols,
        ["lot", "household_id"],
        block="shiftright(lot, 48)",
        sums={"place": "1"},
        group_sums={"stratum_size": "1"},
    )
    is_holdout = f"place <= stratum_size * {percent} DIV 100"
    return ranked_households.select(
        "household_id",
        *strata_cols,
        "stratum_size",
        *aliased_columns(is_holdout=is_holdout),
    )
