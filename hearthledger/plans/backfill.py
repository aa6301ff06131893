"""Backfill of the lifecycle table for all fiscal years, including those outside the reporting window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.model.lifecycle import STATUS_COLUMNS
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.warehouse import Partitioning

FIRST_BACKFILLED_FY = 1996


def lifecycle_backfill(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    first_fy: int = FIRST_BACKFILLED_FY,
    last_fy: int | None = None,
) -> DataFrame:
    """Write each household's lifecycle bucket for a range of fiscal years, partitioned by year.

    The range is capped at the anchor year, and a household's rows start in the year of its first
    gift. Only partitions in the range are overwritten. Returns the whole table.
    """
    model = GivingModel.open(spark, source_dir, settings)
    years = model.anchor.years_from(first_fy)
    if last_fy is not None:
        years = range(years.start, min(years.stop, last_fy + 1))
    lifecycle_df = (
        model.classified(model.giving_history.filter("household_id IS NOT NULL"), years)
        .filter("target_fy >= first_gift_fy")
        .select("household_id", "target_fy", *STATUS_COLUMNS)
    )
    table = model.warehouse.table("lifecycle_backfill")
    if table.exists():
        return table.replace_partitions(lifecycle_df, years).read()
    return table.replace(lifecycle_df, Partitioning.by("target_fy")).read()
