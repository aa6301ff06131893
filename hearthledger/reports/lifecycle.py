"""Reports on lifecycle statuses: household counts, transitions and projections."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from hearthledger.functions.expressions import (
    aliased_columns,
    is_in,
    safe_divide,
    total,
)
from hearthledger.functions.fiscal import parse_year_label
from hearthledger.functions.text import is_populated
from hearthledger.model.households import amount_in_year
from hearthledger.model.lifecycle import (
    LAPSED_STATUSES,
    NEW_DONOR,
    NO_HISTORY,
    STATUSES,
)
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings

_PROJECTED_STATUSES = [status for status in STATUSES if status != NO_HISTORY]


def lifecycle_scorecard(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report household count, growth, participation and revenue per lifecycle status and fiscal year."""
    model = GivingModel.open(spark, source_dir, settings)
    gift_totals = model.reported_lines.groupBy("lifecycle_id").agg(
        *aliased_columns(gifts="count(DISTINCT gift_id)", amount="sum(designation_amt)")
    )
    status_totals = (
        model.lifecycle_status.join(gift_totals, "lifecycle_id", "left")
        .groupBy("fiscal_year", "lifecycle_status")
        .agg(
            *aliased_columns(
                households="count(*)",
                deceased="count_if(household_deceased = 'Yes')",
                giving_households="count(gifts)",
                gifts="coalesce(sum(gifts), 0)",
                amount=total("amount"),
            )
        )
    )
    year = parse_year_label("fiscal_year")
    prior_year_window = f"(PARTITION BY lifecycle_status ORDER BY {year} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    growth = f"households - coalesce(max(households) OVER {prior_year_window}, 0)"
    return status_totals.select(
        "*",
        *aliased_columns(
            participation=safe_divide("giving_households", "households"),
            household_growth=f"if({year} > min({year}) OVER (), {growth}, NULL)",
        ),
    )


def lifecycle_movement(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report household transitions between lifecycle statuses from one fiscal year to the next."""
    statuses = GivingModel.open(spark, source_dir, settings).lifecycle_status
    share = safe_divide(
        "households", "sum(households) OVER (PARTITION BY to_fiscal_year, from_status)"
    )
    return (
        count_transitions(statuses)
        .filter("from_status IS NOT NULL")
        .select("*", *aliased_columns(share=share))
    )


def count_transitions(statuses: DataFrame) -> DataFrame:
    """Count identified households by year, status and previous status (null in the first year)."""
    household_window = (
        f"(PARTITION BY household_id ORDER BY {parse_year_label('fiscal_year')})"
    )
    transitions = statuses.filter(is_populated("household_id")).select(
        *aliased_columns(
            to_fiscal_year="fiscal_year",
            from_status=f"lag(lifecycle_status) OVER {household_window}",
            to_status="lifecycle_status",
            died=f"household_deceased = 'Yes' AND lag(household_deceased) OVER {household_window} = 'No'",
        )
    )
    return transitions.groupBy("to_fiscal_year", "from_status", "to_status").agg(
        *aliased_columns(households="count(*)", newly_deceased="count_if(died)")
    )


def lifecycle_projection(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    horizon: int = 10,
) -> DataFrame:
    """Project household counts per lifecycle status over the next ``horizon`` years with a Markov chain.

    Transition probabilities are estimated from the reported years, and each projected year adds the mean
    number of new households per complete year. Spark aggregates the transitions to at most one row per
    year and status pair; only those rows are collected to the driver to iterate the chain.
    """
    statuses = GivingModel.open(spark, source_dir, settings).lifecycle_status
    transitions = count_transitions(statuses).filter(f"to_status != '{NO_HISTORY}'")
    expected = _project_household_counts(
        transitions.select(
            "*", *aliased_columns(to_fy=parse_year_label("to_fiscal_year"))
        ).collect(),
        settings,
        horizon,
    )
    columns = {
        "years_ahead": np.arange(horizon + 1, dtype=np.int32).repeat(
            len(_PROJECTED_STATUSES)
        ),
        "lifecycle_status": _PROJECTED_STATUSES * (horizon + 1),
        "expected_households": expected.ravel(),
    }
    return spark.createDataFrame(pa.table(columns))


def _project_household_counts(
    transitions: Sequence[Row], settings: Settings, horizon: int
) -> np.ndarray:
    """Return expected household counts, with one row per year ahead and one column per projected status."""
    status_index = {status: index for index, status in enumerate(_PROJECTED_STATUSES)}
    latest_fy = max((transition.to_fy for transition in transitions), default=None)
    transition_counts = np.zeros((len(status_index), len(status_index)))
    expected = np.zeros((horizon + 1, len(status_index)))
    annual_acquisitions = np.zeros(len(status_index))
    for transition in transitions:
        if transition.from_status in status_index:
            transition_counts[
                status_index[transition.from_status], status_index[transition.to_status]
            ] += transition.households
        if transition.to_fy == latest_fy:
            expected[0, status_index[transition.to_status]] += transition.households
        elif transition.to_status == NEW_DONOR:
            annual_acquisitions[status_index[NEW_DONOR]] += transition.households / (
                settings.reported_years - 1
            )

    # Treat a status with no observed outgoing transitions as an absorbing state.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    for year in range(horizon):
        expected[year + 1] = expected[year] @ transition_matrix + annual_acquisitions
    return expected


def reactivation_rates(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute yearly reactivation rates of living lapsed households, by cohort and current portfolio."""
    model = GivingModel.open(spark, source_dir, settings)
    return (
        model.classified(
            model.known_givers.join(model.holdings, "household_id", "left"),
            model.reported_years,
        )
        .filter(
            f"household_deceased = 'No' AND {is_in('lifecycle_status', LAPSED_STATUSES)}"
        )
        .select(
            *aliased_columns(
                fiscal_year="target_fy",
                cohort_fy="first_gift_fy",
                given=amount_in_year("target_fy"),
            ),
            "staff_id",
        )
        .groupBy("fiscal_year", "cohort_fy", "staff_id")
        .agg(
            *aliased_columns(
                lapsed_households="count(*)",
                reactivated="count(given)",
                amount=total("given"),
                reactivation_rate=safe_divide("count(given)", "count(*)"),
            )
        )
    )
