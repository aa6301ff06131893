"""Fund recommendations for each household."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import literal
from hearthledger.plans.giving_model import GivingModel
from hearthledger.reports.funds import supported_funds
from hearthledger.settings import DEFAULTS, Settings


def designation_recommendations(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    known_through: date | None = None,
    count: int = 5,
) -> DataFrame:
    """Recommend the funds that most often co-occur with those each household already supports.

    Uses only gifts dated on or before ``known_through`` and excludes funds the household had already
    supported by that date. Pass the as-of date to use all available history.
    """
    known_through = known_through or settings.fiscal.last_day(
        settings.last_complete_fy - 1
    )
    lines = GivingModel.open(spark, source_dir, settings).household_lines.filter(
        f"gift_dt <= {literal(known_through)}"
    )
    return (
        supported_funds(lines)
        .suggestions(count)
        .toDF("household_id", "choice_no", "designation", "score")
    )
