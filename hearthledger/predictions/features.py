"""Point-in-time household features at each fiscal year end, with next-year outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import literal, as_money, aliased_columns, total
from hearthledger.operators.calendars import fill_missing_years
from hearthledger.settings import Settings

# The ``gift_source`` value for automatic payments.
AUTOMATIC_SOURCE = "AUTO"

# A household that gives in at least this many months of a year is treated as a recurring donor.
REGULAR_MONTHS = 4


def log_amount(amount_expr: str) -> str:
    """Return a SQL expression for ``log1p`` of an amount, clipping negative amounts to zero."""
    return f"log1p(greatest(double({amount_expr}), 0))"


# Feature names mapped to SQL expressions over ``year_end_snapshots``. No feature uses future data.
FEATURES = {
    "gave": "gifts > 0",
    "gave_year_before": "gifts_1_before > 0",
    "gave_two_years_before": "gifts_2_before > 0",
    "log_gifts": "log1p(gifts)",
    "log_amount": log_amount("amount"),
    "log_amount_year_before": log_amount("amount_1_before"),
    "log_amount_two_years_before": log_amount("amount_2_before"),
    "log_largest_gift": log_amount("largest_gift"),
    "share_of_months": "months / 12",
    "last_month": "last_month / 12",
    "regular": f"months >= {REGULAR_MONTHS}",
    "regular_but_stopped": f"months >= {REGULAR_MONTHS} AND last_month < 12",
    "automatic_share": "automatic_gifts / greatest(gifts, 1)",
    "automatic_but_stopped": "if(last_month < 12, automatic_gifts / greatest(gifts, 1), 0)",
    "new": "tenure = 1",
    "log_years_given": "ln(years_given)",
    "share_of_years": "years_given / tenure",
    "log_gifts_per_year": "ln(lifetime_gifts / years_given)",
    "log_usual_year": "log_usual_year",
    "log_mean_gift": log_amount("lifetime_amount / lifetime_gifts"),
    "log_years_lapsed": "log1p(years_lapsed)",
    "log_usual_year_faded": "log_usual_year / (1 + years_lapsed)",
    "log_amount_by_loyalty": f"{log_amount('amount')} * ln(years_given)",
    "log_amount_if_new": f"if(tenure = 1, {log_amount('amount')}, 0)",
}


def recency_weight(latest_fy: int, half_life: float) -> str:
    """Return a SQL expression for exponential decay: 1 at ``latest_fy``, halving every ``half_life`` years back."""
    return f"pow(0.5D, ({latest_fy} - fiscal_year) / {literal(float(half_life))})"


def year_end_snapshots(
    sourced_gifts: DataFrame, last_fy: int, settings: Settings
) -> DataFrame:
    """Return one row per household and year from its first gift through ``last_fy``, including years with no gifts.

    ``next_gifts`` and ``next_amount`` hold the following year's outcomes. All other columns use only gifts
    made by the end of the row's fiscal year.
    """
    month_expr = settings.fiscal.month_sql("gift_dt")
    measures = {
        "gifts": "count(*)",
        "amount": total("amount"),
        "largest_gift": "max(double(amount))",
        "months": f"bit_count(bit_or(shiftleft(1, {month_expr})))",
        "last_month": f"max({month_expr})",
        "automatic_gifts": f"count_if(gift_source = '{AUTOMATIC_SOURCE}')",
    }
    outcome_fy = last_fy + 1
    yearly_measures = (
        sourced_gifts.filter(f"fiscal_year <= {outcome_fy}")
        .groupBy("household_id", "fiscal_year")
        .agg(*aliased_columns(**measures))
    )
    window = "OVER (PARTITION BY household_id ORDER BY fiscal_year)"
    snapshots = fill_missing_years(
        yearly_measures, "household_id", outcome_fy, list(measures)
    ).select(
        "*",
        *aliased_columns(
            gifts_1_before=f"lag(gifts, 1, 0) {window}",
            gifts_2_before=f"lag(gifts, 2, 0) {window}",
            amount_1_before=f"lag(double(amount), 1, 0) {window}",
            amount_2_before=f"lag(double(amount), 2, 0) {window}",
            best_year=f"max(double(amount)) {window}",
            tenure=f"row_number() {window}",
            years_given=f"count_if(gifts > 0) {window}",
            years_lapsed=f"fiscal_year - max(if(gifts > 0, fiscal_year, NULL)) {window}",
            lifetime_gifts=f"sum(gifts) {window}",
            lifetime_amount=f"sum(double(amount)) {window}",
            log_usual_year=f"avg(if(gifts > 0, {log_amount('amount')}, NULL)) {window}",
            next_gifts=f"lead(gifts) {window}",
            next_amount=as_money(f"lead(amount) {window}"),
        ),
    )
    return snapshots.filter(f"fiscal_year <= {last_fy}")
