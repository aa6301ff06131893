"""SCD Type 2 history of household giving levels, which the nightly overwrite does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import literal, aliased_columns
from hearthledger.model.history import daily_totals
from hearthledger.operators.joins import skew_safe_join
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.scratch import stage
from hearthledger.sources.upsert import (
    partition_by_household,
    get_affected_partitions,
    replace_rows_by_key,
)


def giving_level_history(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    from_session: str | None = None,
) -> DataFrame:
    """Write the validity periods of each household's giving levels and return the full table.

    A full load overwrites the table. With ``from_session``, an incremental load recomputes only households
    with a gift entered in that session or later, plus those whose key was added or removed (e.g. after a
    marriage). A new gift that raises the level closes the current period and opens the next. A
    late-arriving gift can also shift an earlier boundary, so each affected household is rebuilt from its
    full gift history. This makes the load idempotent.
    """
    model = GivingModel.open(spark, source_dir, settings)
    table = model.warehouse.table("giving_level_history")
    gifts = model.received_gifts.filter(f"gift_dt >= {literal(settings.levels_since)}")
    if from_session is None or not table.exists():
        return table.replace(
            level_periods(gifts, settings), partition_by_household(spark)
        ).read()

    new_gifts = model.credited(
        model.sources["gift_details"].filter(f"session_no >= {literal(from_session)}")
    )
    source_keys = gifts.select("household_id")
    target_keys = table.read().select("household_id")
    added_or_removed_keys = source_keys.subtract(target_keys).union(
        target_keys.subtract(source_keys)
    )
    changed_keys = stage(
        new_gifts.select("household_id").union(added_or_removed_keys).distinct()
    )
    periods = level_periods(
        skew_safe_join(gifts, changed_keys, "household_id", "left_semi"), settings
    )
    return replace_rows_by_key(
        table, get_affected_partitions(table, changed_keys), changed_keys, periods
    ).read()


def level_periods(gifts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per household and level held. Levels use fiscal year-to-date totals and never decrease."""
    daily_amounts = daily_totals(gifts)
    year_to_date = (
        "sum(amount) OVER (PARTITION BY household_id, fiscal_year ORDER BY gift_dt)"
    )
    level_start_dates = (
        daily_amounts.select("*", *aliased_columns(year_to_date=year_to_date))
        .groupBy("household_id")
        .agg(
            *aliased_columns(
                general="min(gift_dt)",
                mid_level=f"min(gift_dt) FILTER (WHERE year_to_date >= {settings.mid_level_amount})",
                major=f"min(gift_dt) FILTER (WHERE year_to_date >= {settings.major_amount})",
            )
        )
    )
    unpivot_expr = """stack(3, 'General', general, mid_level, 'Mid-level', mid_level, major, 'Major', major, NULL)
                 AS (giving_level, valid_from, next_from)"""
    return (
        level_start_dates.selectExpr("household_id", unpivot_expr)
        .filter("valid_from IS DISTINCT FROM next_from")
        .select(
            "*",
            *aliased_columns(
                valid_to="date_sub(next_from, 1)", is_current="next_from IS NULL"
            ),
        )
        .drop("next_from")
    )
