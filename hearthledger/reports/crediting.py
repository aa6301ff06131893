"""Reports on how gift crediting and householding affect giving metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import aliased_columns, safe_divide, total
from hearthledger.functions.text import is_populated
from hearthledger.model.credit import PARTY_ID, join_rows_to_gifts
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.schemas import GIFT_KEY


def intermediary_reassignment(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how much of each fund's or company's giving is credited to individuals, per fiscal year.

    A gift that names two organisations counts in full for both.
    """
    model = GivingModel.open(spark, source_dir, settings)
    organisations = model.sources["gift_recognition"].filter(
        f"sa_id_type = 'O' AND {is_populated('ext_org_id')}"
    )
    is_reassigned = "sa_id_type = 'P'"
    return (
        join_rows_to_gifts(
            organisations.select(*GIFT_KEY, "ext_org_id").distinct(),
            model.received_gifts,
        )
        .groupBy("ext_org_id", "fiscal_year")
        .agg(
            *aliased_columns(
                gifts="count(*)",
                amount=total("amount"),
                reassigned_gifts=f"count_if({is_reassigned})",
                reassigned_amount=total("amount", is_reassigned),
                households_behind=f"count(DISTINCT if({is_reassigned}, household_id, NULL))",
            )
        )
    )


def householding_effect(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute giver counts and retention at three grains to show the double counting that householding removes.

    The ``basis`` column identifies the grain: recognised party, credited donor or household.
    """
    model = GivingModel.open(spark, source_dir, settings)
    gifts = model.received_gifts
    parties = (
        model.sources["gift_recognition"]
        .select(*GIFT_KEY, *aliased_columns(giver=PARTY_ID))
        .filter(is_populated("giver"))
    )
    recognised = join_rows_to_gifts(parties, gifts).selectExpr(
        "fiscal_year", "'recognised' AS basis", "giver"
    )
    unpivot_expr = (
        "stack(2, 'household', household_id, 'donor', donor_id) AS (basis, giver)"
    )
    credited = gifts.selectExpr("fiscal_year", unpivot_expr)

    gave_prior_year = "lag(fiscal_year) OVER (PARTITION BY giver, basis ORDER BY fiscal_year) = fiscal_year - 1"
    annual_counts = (
        recognised.unionByName(credited.filter("giver IS NOT NULL"))
        .distinct()
        .select("*", *aliased_columns(gave_year_before=gave_prior_year))
        .groupBy("basis", "fiscal_year")
        .agg(*aliased_columns(givers="count(*)", retained="count_if(gave_year_before)"))
    )
    prior_year_window = "(PARTITION BY basis ORDER BY fiscal_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return annual_counts.select(
        "*",
        *aliased_columns(
            retention_rate=safe_divide(
                "retained", f"max(givers) OVER {prior_year_window}"
            )
        ),
    )
