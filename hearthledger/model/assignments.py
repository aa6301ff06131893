"""Assignments of households to giving representatives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import literal, aliased_columns, is_in, sort_key
from hearthledger.model.credit import PARTY_ID, with_household
from hearthledger.settings import Settings


def assignment_periods(
    staff_assignments: DataFrame, people: DataFrame, settings: Settings
) -> DataFrame:
    """Return all active and ended portfolio assignments with their household ID.

    ``people`` must have ``emplid`` and ``household_id``; a stored person summary is sufficient.
    Assignments with no matching person fall back to the organisation ID, or to the party ID if
    ``settings.assign_unknown_people`` is enabled.
    """
    portfolio = staff_assignments.filter(
        is_in("purpose_cd", settings.assignment_purposes)
    )
    fallback_expr = (
        PARTY_ID if settings.assign_unknown_people else "nullif(ext_org_id, '')"
    )
    return with_household(portfolio, people, fallback_expr).select(
        "household_id", "staff_id", "purpose_cd", "start_dt", "end_dt"
    )


def active(periods: DataFrame) -> DataFrame:
    """Return assignments with no end date. Even a future end date makes an assignment inactive."""
    return periods.filter("end_dt IS NULL")


def preferred_assignment(settings: Settings) -> str:
    """Return a SQL aggregate picking ``staff_id`` and ``purpose_cd`` by purpose order, then lowest staff ID."""
    purposes = ", ".join(map(literal, settings.assignment_purposes))
    precedence = sort_key(f"array_position(array({purposes}), purpose_cd)", "staff_id")
    return f"min_by(struct(staff_id, purpose_cd), {precedence})"


def get_active_assignments(periods: DataFrame, settings: Settings) -> DataFrame:
    """Return the highest-priority active assignment for each household."""
    preferred = (
        active(periods)
        .groupBy("household_id")
        .agg(*aliased_columns(chosen=preferred_assignment(settings)))
    )
    return preferred.select("household_id", "chosen.*")
