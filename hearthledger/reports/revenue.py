"""Revenue reports: year-over-year change, year-to-date pacing and donor concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import (
    literal,
    as_money,
    aliased_columns,
    safe_divide,
    total,
)
from hearthledger.model.history import daily_totals, yearly_movements, yearly_totals
from hearthledger.operators.calendars import build_date_spine
from hearthledger.operators.histograms import amount_block
from hearthledger.operators.running import add_running_totals
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.scratch import stage


def revenue_bridge(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each complete year's change in revenue by household movement.

    The movements are new, reactivated, upgraded, steady, downgraded and lapsed.
    """
    annual_totals = yearly_totals(
        GivingModel.open(spark, source_dir, settings).received_gifts
    )
    return (
        yearly_movements(annual_totals)
        .filter(f"fiscal_year <= {settings.last_complete_fy}")
        .groupBy("fiscal_year", "movement")
        .agg(
            *aliased_columns(
                households="count(*)",
                prior_amount=total("prior_amount"),
                current_amount=total("current_amount"),
            )
        )
        .select(
            "*",
            *aliased_columns(amount_change=as_money("current_amount - prior_amount")),
        )
    )


def fiscal_year_pacing(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare year-to-date revenue and giving households with the prior year, for each day of the reported years.

    A household is counted on the day of its first gift of the year, which turns the running distinct
    count into a running sum over one row per day.
    """
    fiscal = settings.fiscal
    comparison_start = fiscal.first_day(settings.first_reported_fy - 1)
    gifts = GivingModel.open(spark, source_dir, settings).received_gifts
    is_first_gift_of_year = "row_number() OVER (PARTITION BY household_id, fiscal_year ORDER BY gift_dt) = 1"
    daily_metrics = (
        daily_totals(gifts.filter(f"gift_dt >= {literal(comparison_start)}"))
        .select(
            "amount",
            *aliased_columns(report_dt="gift_dt", opens_year=is_first_gift_of_year),
        )
        .groupBy("report_dt")
        .agg(*aliased_columns(amount=total("amount"), newcomers="count_if(opens_year)"))
    )
    ytd_window = f"(PARTITION BY {fiscal.year_sql('report_dt')} ORDER BY report_dt)"
    ytd_metrics = (
        build_date_spine(spark, comparison_start, settings.as_of, "report_dt")
        .join(daily_metrics, "report_dt", "left")
        .select(
            "report_dt",
            *aliased_columns(
                day_amount=as_money("amount"),
                ytd_amount=as_money(f"sum(amount) OVER {ytd_window}"),
                ytd_households=f"coalesce(sum(newcomers) OVER {ytd_window}, 0)",
            ),
        )
    )

    def prior_year_sql(column: str) -> str:
        spans_leap_day = "datediff(report_dt, add_months(report_dt, -12)) = 366"
        lag_exprs = [
            f"lag({column}, {offset}) OVER (ORDER BY report_dt)"
            for offset in (366, 365)
        ]
        return f"if({spans_leap_day}, {', '.join(lag_exprs)})"

    prior_year_columns = aliased_columns(
        prior_ytd_amount=prior_year_sql("ytd_amount"),
        prior_ytd_households=prior_year_sql("ytd_households"),
    )
    return ytd_metrics.select("*", *prior_year_columns).filter(
        f"report_dt >= {literal(fiscal.first_day(settings.first_reported_fy))}"
    )


def giving_concentration(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how concentrated each year's revenue is among the top-giving households.

    All measures are exact and computed from a histogram of yearly totals. Each row carries the count and
    total of households that gave more, which determines how many of its households are within any cut-off.
    """
    annual_totals = yearly_totals(
        GivingModel.open(spark, source_dir, settings).received_gifts
    )
    histogram = (
        annual_totals.select("fiscal_year", *aliased_columns(given="amount"))
        .filter("given > 0")
        .groupBy("fiscal_year", "given")
        .agg(*aliased_columns(givers="count(*)"))
    )
    ranked = add_running_totals(
        stage(histogram),
        ["fiscal_year"],
        ["given"],
        amount_block("given"),
        sums={"givers_so_far": "givers", "given_so_far": "given * givers"},
        group_sums={"households": "givers", "revenue": "given * givers"},
    ).select(
        "*",
        *aliased_columns(
            larger="households - givers_so_far",
            given_by_larger="revenue - given_so_far",
        ),
    )

    def clamp_count_sql(count_expr: str) -> str:
        return f"least(givers, greatest({count_expr}, 0))"

    def top_share_sql(percent: int) -> str:
        top_households = f"(households * {percent} + 99) DIV 100"
        return safe_divide(
            f"sum(given * {clamp_count_sql(f'{top_households} - larger')})", "revenue"
        )

    # Ceiling division of the shortfall from 80% of revenue by the amount, both scaled by 5 to stay exact.
    households_needed = (
        "(4 * revenue - 5 * given_by_larger + 5 * given - 0.01) DIV (5 * given)"
    )
    # Sum of pairwise differences: add an amount once per household that gave less, subtract it once per one that gave more.
    gini_numerator = "sum(given * givers * (givers_so_far - givers - larger))"
    return (
        ranked.groupBy("fiscal_year", "households", "revenue")
        .agg(
            *aliased_columns(
                amount=as_money("revenue"),
                top_1_percent_share=top_share_sql(1),
                top_10_percent_share=top_share_sql(10),
                households_for_80_percent=f"sum({clamp_count_sql(households_needed)})",
                gini=safe_divide(gini_numerator, "households * revenue"),
            )
        )
        .drop("revenue")
    )
