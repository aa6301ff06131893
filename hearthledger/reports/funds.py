"""Market basket analysis of funds supported by the same households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import aliased_columns
from hearthledger.functions.text import is_populated
from hearthledger.operators.baskets import Baskets
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings


def supported_funds(household_lines: DataFrame) -> Baskets:
    """Build a basket of the funds each household has given to, regardless of date or amount."""
    return Baskets(
        household_lines.filter(is_populated("designation")),
        basket="household_id",
        item="designation",
    )


def designation_affinity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of funds supported by the same households, for planning cross-programme appeals.

    ``lift`` is the ratio of observed co-occurrence to that expected if the funds were independent.
    """
    baskets = supported_funds(
        GivingModel.open(spark, source_dir, settings).household_lines
    )
    return baskets.pair_counts().select(
        *aliased_columns(
            designation_a="item_a",
            designation_b="item_b",
            households_a="baskets_a",
            households_b="baskets_b",
            households_both="baskets_both",
            lift=f"double(baskets_both) * {baskets.basket_count} / (double(baskets_a) * baskets_b)",
        )
    )
