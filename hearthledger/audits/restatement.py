"""Audit of lifecycle status changes caused by late-arriving gifts in previously reported years."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import aliased_columns, is_in
from hearthledger.model.lifecycle import NO_HISTORY


def restated_statuses(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare two snapshots of the lifecycle table over the fiscal years that both cover.

    Returns one row per household and year in the current snapshot whose status changed. A household
    missing from the previous snapshot is treated as having had no giving history.
    """
    previous_years = [
        row.fiscal_year
        for row in previous_df.select("fiscal_year").distinct().collect()
    ]
    previous_statuses_df = previous_df.selectExpr(
        "household_id", "fiscal_year", "lifecycle_status AS earlier_status"
    )
    return (
        current_df.filter(
            f"household_id IS NOT NULL AND {is_in('fiscal_year', previous_years)}"
        )
        .join(previous_statuses_df, ["household_id", "fiscal_year"], "left")
        .select(
            "household_id",
            "fiscal_year",
            *aliased_columns(
                old_status=f"coalesce(earlier_status, '{NO_HISTORY}')",
                new_status="lifecycle_status",
                new_household="earlier_status IS NULL",
            ),
        )
        .filter("old_status != new_status")
    )
