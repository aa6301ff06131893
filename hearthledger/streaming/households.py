"""Streaming jobs that update household-level tables as gifts arrive.

Micro-batches use the same model as the nightly tables, which keeps the business rules consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import literal, as_money, aliased_columns, total
from hearthledger.functions.levels import explode_thresholds
from hearthledger.functions.text import is_populated
from hearthledger.model.history import earliest_of
from hearthledger.model.lifecycle import status_in_year
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.extracts import Sources
from hearthledger.sources.scratch import staged_briefly
from hearthledger.sources.warehouse import Warehouse
from hearthledger.streaming.runner import (
    MergeOnReadTable,
    is_batch_pending,
    model_of_batch,
    model_of_people,
    run_stream,
)

_HOUSEHOLD_YEAR_KEY = ["household_id", "fiscal_year"]


def stream_first_gifts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each household's first gift, updating it when an earlier gift arrives late."""
    table = MergeOnReadTable(
        Warehouse(spark, settings.warehouse_dir).table("first_gifts"), earliest_of
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with model_of_batch(batch_df, source_dir, settings) as model:
            table.fold(batch_id, model.first_gifts)

    return table.run(
        Sources(spark, source_dir, settings).stream("gift_details", files_per_batch),
        process_batch,
        interval,
    )


def stream_lifecycle_status(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
    interval: str | None = None,
    target_fy: int | None = None,
) -> DataFrame:
    """Track each household's lifecycle and renewal status as gifts arrive.

    The table stores all of a household's gift dates, including future ones. The as-of date and
    ``target_fy`` (default: the current fiscal year) are applied at read time. A post-dated gift therefore
    counts once its date is reached, and the table remains valid after a fiscal year rollover.
    """
    table = MergeOnReadTable(
        Warehouse(spark, settings.warehouse_dir).table("giving_days"), _merge_gift_days
    )
    target_fy = target_fy or settings.current_fy

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with model_of_batch(batch_df, source_dir, settings) as model:
            valid_gifts_df = model.counted_gifts.filter(
                "classified AND household_id IS NOT NULL AND gift_dt IS NOT NULL"
            )
            table.fold(
                batch_id,
                valid_gifts_df.select(
                    "household_id", *aliased_columns(gift_days="array(gift_dt)")
                ),
            )

    state_df = table.run(
        Sources(spark, source_dir, settings).stream("gift_details", files_per_batch),
        process_batch,
        interval,
    )
    as_of_df = state_df.select(
        "household_id",
        *aliased_columns(
            days=f"filter(gift_days, day -> day <= {literal(settings.as_of)})"
        ),
    )
    fiscal_years_expr = f"transform(days, day -> {settings.fiscal.year_sql('day')})"
    history_df = as_of_df.filter("size(days) > 0").select(
        "*", *aliased_columns(history_years=fiscal_years_expr)
    )
    return history_df.select(
        "household_id",
        *aliased_columns(
            first_gift_fy="array_min(history_years)",
            last_gift_dt="array_max(days)",
            lifecycle_status=status_in_year(str(target_fy)),
            gave_this_year=f"array_contains(history_years, {target_fy})",
        ),
    )


def _merge_gift_days(rows: DataFrame) -> DataFrame:
    gift_dates_df = rows.selectExpr("household_id", "explode(gift_days) AS gift_dt")
    return gift_dates_df.groupBy("household_id").agg(
        *aliased_columns(gift_days="sort_array(collect_set(gift_dt))")
    )


def stream_level_alerts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert the representative once when a household's fiscal-year total reaches the mid-level or major threshold.

    Only positive lines count, so totals never decrease and cross each threshold in exactly one batch.
    Alerts are committed before totals; a failure between the two writes duplicates neither on replay.
    """
    warehouse = Warehouse(spark, settings.warehouse_dir)
    totals_table = MergeOnReadTable(warehouse.table("level_alert_totals"), _sum_amounts)
    alerts_table = warehouse.table("level_alerts")
    eligibility_filter = f"positive_amt > 0 AND gift_dt >= {literal(settings.levels_since)} AND {is_populated('household_id')}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with model_of_batch(batch_df, source_dir, settings) as model:
            amounts_df = model.counted_gifts.filter(eligibility_filter).select(
                *_HOUSEHOLD_YEAR_KEY, *aliased_columns(amount=as_money("positive_amt"))
            )
            with staged_briefly(_sum_amounts(amounts_df), spark) as batch_totals_df:
                if is_batch_pending(alerts_table, batch_id):
                    write_alerts(
                        _find_level_crossings(batch_totals_df, totals_table, settings),
                        batch_id,
                    )
                totals_table.fold(batch_id, batch_totals_df)

    def write_alerts(crossings_df: DataFrame, batch_id: int) -> None:
        sources = Sources(spark, source_dir, settings)
        with model_of_people(
            sources["crm_staff_assignments"], sources, settings
        ) as model:
            alerts_table.append(
                crossings_df.join(model.holdings, "household_id", "left"), batch_id
            )
        alerts_table.compact(lambda rows: rows.hint("rebalance"))

    gift_stream = Sources(spark, source_dir, settings).stream(
        "gift_details", files_per_batch
    )
    return run_stream(alerts_table, gift_stream, process_batch, interval).read()


def _sum_amounts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_HOUSEHOLD_YEAR_KEY).agg(
        *aliased_columns(amount=total("amount"))
    )


def _find_level_crossings(
    batch_totals_df: DataFrame, totals_table: MergeOnReadTable, settings: Settings
) -> DataFrame:
    """Return the giving levels newly reached when ``batch_totals_df`` is added to the stored totals."""
    changes_df = (
        totals_table.changes.read()
        if totals_table.changes.exists()
        else batch_totals_df.limit(0)
    )
    previous_totals_df = _sum_amounts(
        changes_df.join(batch_totals_df, _HOUSEHOLD_YEAR_KEY, "left_semi")
    )
    return (
        batch_totals_df.join(
            previous_totals_df.withColumnRenamed("amount", "earlier"),
            _HOUSEHOLD_YEAR_KEY,
            "left",
        )
        .selectExpr(
            *_HOUSEHOLD_YEAR_KEY,
            "amount",
            "coalesce(earlier, 0) AS earlier",
            explode_thresholds(settings),
        )
        .filter("earlier < threshold AND earlier + amount >= threshold")
        .select(*_HOUSEHOLD_YEAR_KEY, "giving_level")
    )
