"""Exact order statistics from histograms of amounts.

A histogram has one row per group and distinct amount, so an amount takes one row regardless of its
frequency, and no task ever holds all amounts of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import aliased_columns
from hearthledger.operators.running import add_running_totals
from hearthledger.sources.scratch import stage

# Amounts have two decimal places, so a block of this width holds at most 100,000 distinct values.
BLOCK_WIDTH = 1_000


def amount_block(amount: str) -> str:
    """Return SQL that buckets ``amount`` into blocks for ``add_running_totals``. Nulls form the first block."""
    return f"coalesce(floor(double({amount}) / {BLOCK_WIDTH}), {-(2**63)})"


def add_cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], amount: str, weight: str
) -> DataFrame:
    """Add ``at_or_below``, the inclusive cumulative weight by amount, and ``population``, the group's total weight."""
    return add_running_totals(
        histogram,
        keys,
        [amount],
        amount_block(amount),
        sums={"at_or_below": weight},
        group_sums={"population": weight},
    )


def summarise_with_median(
    histogram: DataFrame,
    keys: Sequence[str],
    amount: str,
    weight: str,
    /,
    **measures: str,
) -> DataFrame:
    """Return one row per group with the aggregates in ``measures`` and the exact ``median`` of ``amount``.

    Zero-weight rows count towards the measures only. A group with only such rows has a null median.
    """

    def amount_at_rank(rank: str) -> str:
        return f"min({amount}) FILTER (WHERE {weight} > 0 AND at_or_below >= {rank})"

    median_expr = f"double({amount_at_rank('(population + 1) DIV 2')} + {amount_at_rank('population DIV 2 + 1')}) / 2"
    return (
        add_cumulative_weights(stage(histogram), keys, amount, weight)
        .groupBy(*keys)
        .agg(*aliased_columns(**measures, median=median_expr))
    )
