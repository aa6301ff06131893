"""Reports on representatives' portfolios: performance, unassigned candidates and proposed allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hearthledger.functions.expressions import as_money, aliased_columns, total
from hearthledger.model.assignments import preferred_assignment
from hearthledger.model.history import yearly_movements, yearly_totals
from hearthledger.model.households import amount_in_year
from hearthledger.operators.allocation import allocate_in_order
from hearthledger.operators.running import add_row_numbers
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings

# Maps each household count column to the movement it counts.
_OUTCOMES = {
    "acquired": "New",
    "reactivated": "Reactivated",
    "upgraded": "Upgraded",
    "downgraded": "Downgraded",
    "lapsed": "Lapsed",
}


def portfolio_outcomes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise revenue, upgrades, lapses and reactivations per current portfolio and reported year."""
    model = GivingModel.open(spark, source_dir, settings)
    count_exprs = {"givers": "count(current_amount)"}
    count_exprs |= {
        column: f"count_if(movement = '{movement}')"
        for column, movement in _OUTCOMES.items()
    }
    outcomes = (
        yearly_movements(yearly_totals(model.received_gifts))
        .filter(f"fiscal_year >= {settings.first_reported_fy}")
        .join(model.holdings, "household_id")
        .groupBy(*aliased_columns(holder="staff_id", result_fy="fiscal_year"))
        .agg(*aliased_columns(amount="sum(current_amount)", **count_exprs))
    )
    years_expr = f"explode(sequence({settings.first_reported_fy}, {settings.current_fy})) AS fiscal_year"
    portfolios = (
        model.holdings.groupBy("staff_id")
        .agg(*aliased_columns(households="count(*)"))
        .selectExpr("*", years_expr)
    )
    return (
        portfolios.join(
            outcomes, expr("staff_id <=> holder AND fiscal_year = result_fy"), "left"
        )
        .fillna(0, list(count_exprs))
        .select(
            "staff_id",
            "fiscal_year",
            "households",
            "givers",
            *aliased_columns(amount=as_money("amount")),
            *_OUTCOMES,
        )
    )


def portfolio_candidates(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the living major and mid-level households that have no representative yet."""
    return rank_candidates(GivingModel.open(spark, source_dir, settings))


def rank_candidates(model: GivingModel) -> DataFrame:
    """Rank candidates by giving level (major first), then by descending total over the reported years."""
    reported_years = range(
        model.settings.first_reported_fy, model.settings.current_fy + 1
    )
    recent_amount = as_money(
        " + ".join(f"coalesce({amount_in_year(year)}, 0)" for year in reported_years)
    )
    candidates = (
        model.known_givers.filter("giving_level != 'General'")
        .join(model.holdings, "household_id", "left_anti")
        .join(model.attributes("territory", "last_death_fy"), "household_id", "left")
        .filter("last_death_fy IS NULL")
        .select(
            "household_id",
            "giving_level",
            "constituent_type",
            "territory",
            *aliased_columns(recent_amount=recent_amount),
            "last_gift_dt",
        )
    )
    return add_row_numbers(
        candidates,
        ["giving_level != 'Major'", "-recent_amount", "household_id"],
        "priority",
    )


def portfolio_allocation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose a representative for every candidate, based on territory experience and workload balance.

    Candidates are allocated in priority order. Existing assignments are never changed.
    """
    model = GivingModel.open(spark, source_dir, settings)
    current_assignments = model.holdings.filter("staff_id IS NOT NULL").join(
        model.attributes("territory"), "household_id", "left"
    )
    return allocate_in_order(rank_candidates(model), current_assignments)


def portfolio_revenue_as_assigned(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Credit each gift to the representative assigned to the household as of the gift date."""
    model = GivingModel.open(spark, source_dir, settings)
    first_fy = model.cash_gifts.selectExpr(
        f"least(min(fiscal_year), {settings.current_fy})"
    ).first()[0]
    periods = _split_periods_by_fiscal_year(
        model.assignment_periods, first_fy, settings
    )
    daily_gifts = model.received_gifts.groupBy(
        "household_id", "fiscal_year", "gift_dt"
    ).agg(*aliased_columns(gifts="count(*)", amount=total("amount")))
    join_condition = expr(
        "household_id = held_id AND fiscal_year = held_fy AND gift_dt BETWEEN held_from AND held_to"
    )
    return (
        daily_gifts.join(periods, join_condition, "left")
        .groupBy(*daily_gifts.columns)
        .agg(*aliased_columns(holder=preferred_assignment(settings)))
        .groupBy("fiscal_year", "holder.staff_id", "holder.purpose_cd")
        .agg(
            *aliased_columns(
                gifts="sum(gifts)",
                households="count(DISTINCT household_id)",
                amount=total("amount"),
            )
        )
    )


def _split_periods_by_fiscal_year(
    periods: DataFrame, first_fy: int, settings: Settings
) -> DataFrame:
    """Split periods at fiscal year boundaries, keeping the preferred assignment per household and date range.

    This turns the range join into an equi-join on household and year. The rows per join key on both
    sides are bounded by the calendar, regardless of how many gifts or assignments a household has.
    """
    fiscal = settings.fiscal
    periods_with_years = periods.filter("household_id IS NOT NULL").select(
        "*",
        *aliased_columns(
            from_fy=f"greatest({fiscal.year_sql('start_dt')}, {first_fy})",
            to_fy=f"least({fiscal.year_sql('end_dt')}, {settings.current_fy})",
        ),
    )
    segment_keys = aliased_columns(
        held_id="household_id",
        held_from=f"greatest(start_dt, {fiscal.first_day_sql('held_fy')})",
        held_to=f"least(end_dt, date_sub({fiscal.first_day_sql('held_fy + 1')}, 1))",
    )
    return (
        periods_with_years.filter("from_fy <= to_fy")
        .selectExpr("*", "explode(sequence(from_fy, to_fy)) AS held_fy")
        .groupBy("held_fy", *segment_keys)
        .agg(*aliased_columns(best=preferred_assignment(settings)))
        .select("held_id", "held_fy", "held_from", "held_to", "best.*")
    )
