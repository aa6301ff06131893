"""Monthly gift count and revenue forecasts per programme, based on prior fiscal years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import literal, as_money, aliased_columns, total
from hearthledger.operators.joins import skew_safe_join
from hearthledger.plans.giving_model import GivingModel
from hearthledger.predictions.features import recency_weight
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.scratch import stage

# Half-life of the recency weights used to estimate trend and seasonality from all prior years.
HALF_LIFE_YEARS = 4


def revenue_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    fiscal_year: int | None = None,
) -> DataFrame:
    """Return monthly forecasts and actuals per programme for a fiscal year.

    The same month in each prior year is projected forward at the overall growth rate and weighted by
    recency. Gift counts use the weighted mean. Amounts use the weighted median so that a one-off large
    gift does not inflate the forecast.
    """
    fiscal = settings.fiscal
    target_fy = fiscal_year or settings.last_complete_fy
    lines = GivingModel.open(spark, source_dir, settings).eligible_lines
    group_keys = ["designation_type", "fiscal_year", "month"]
    monthly_totals = stage(
        lines.filter(f"gift_dt <= {literal(fiscal.last_day(target_fy))}")
        .select("*", *aliased_columns(month=fiscal.month_sql("gift_dt")))
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                gifts="count(DISTINCT gift_no, session_no)",
                amount=total("designation_amt"),
            )
        )
    )
    history = monthly_totals.filter(f"fiscal_year < {target_fy}")

    # Zero-fill months with no gifts, but only from each programme's first year onwards.
    month_spine = (
        history.groupBy("designation_type")
        .agg(*aliased_columns(first_fy="min(fiscal_year)"))
        .selectExpr(
            "designation_type",
            f"explode(sequence(first_fy, {target_fy})) AS fiscal_year",
        )
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
    )
    # Cap the exponent so that a date mistyped by centuries cannot cause an overflow.
    log_growth = f"ln({literal(_yearly_growth(history, target_fy))}) * ({target_fy} - fiscal_year)"
    growth = f"exp(least({log_growth}, 300))"
    weight = recency_weight(target_fy - 1, HALF_LIFE_YEARS)
    # Down-weight years that need a large growth adjustment, since they are less reliable.
    adjusted_weight = f"{weight} / greatest({growth}, 1)"
    target_filter = f"FILTER (WHERE fiscal_year = {target_fy})"
    history_filter = f"FILTER (WHERE fiscal_year < {target_fy})"
    mean_gifts = f"try_divide(sum({adjusted_weight} * gifts * {growth}) {history_filter}, sum({adjusted_weight}) {history_filter})"
    return (
        skew_safe_join(month_spine, monthly_totals, group_keys)
        .fillna(0, ["gifts", "amount"])
        .groupBy(
            "designation_type",
            *aliased_columns(
                month_start=f"add_months({literal(fiscal.first_day(target_fy))}, month - 1)"
            ),
        )
        .agg(
            *aliased_columns(
                actual_gifts=f"sum(gifts) {target_filter}",
                actual_amount=as_money(f"sum(amount) {target_filter}"),
                forecast_gifts=f"round({mean_gifts}, 6)",
                forecast_amount=f"greatest({_recency_weighted_median(f'amount * {growth}', target_fy)} {history_filter}, 0)",
            )
        )
    )


def _recency_weighted_median(value_expr: str, target_fy: int) -> str:
    """Return a SQL expression for the recency-weighted median, for use on years before ``target_fy``."""
    return f"percentile({value_expr}, 0.5, bigint(1 + 1e6 * {recency_weight(target_fy - 1, HALF_LIFE_YEARS)}))"


def _yearly_growth(monthly_totals: DataFrame, target_fy: int) -> float:
    """Return the recency-weighted median of the year-over-year growth factors in gift count."""
    prior_year_gifts = "max(gifts) OVER (ORDER BY fiscal_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    yearly_counts = monthly_totals.groupBy("fiscal_year").agg(
        *aliased_columns(gifts="sum(gifts)")
    )
    growth_factors = yearly_counts.select(
        "fiscal_year", *aliased_columns(factor=f"gifts / {prior_year_gifts}")
    )
    return growth_factors.selectExpr(
        f"coalesce({_recency_weighted_median('factor', target_fy)}, 1)"
    ).first()[0]
