"""Exact running totals and row numbers over groups of any size.

A plain window processes a whole group in one task. Here each group is split into ordered blocks. A window
runs within each block, and a second window over one summary row per block supplies offsets from earlier blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthledger.functions.expressions import aliased_columns
from hearthledger.sources.scratch import stage


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    sums: Mapping[str, str],
    previous: Mapping[str, str] | None = None,
    group_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals, lagged values and group totals to each row.

    ``df`` is read twice, so stage it first if it is expensive to compute.

    :param keys: non-null grouping columns; empty for a single group.
    :param order: expressions that sort a group, ascending and without ties.
    :param block: expression that is non-decreasing in that order. It may be null throughout a group
        that is small enough for one task, which then needs no summary rows but gets no ``group_sums``.
    :param sums: output columns, each the sum of a non-null expression up to and including the current row.
    :param previous: output columns, each the value of a non-null column in the previous row.
    :param group_sums: output columns, each the sum of an expression over the whole group.
    """
    previous, group_sums = previous or {}, group_sums or {}
    with_block = df.withColumn("_block", F.expr(block))
    block_keys = [*keys, "_block"]

    last_row_fields = ", ".join(
        [*(f"{expr} AS _{i}" for i, expr in enumerate(order)), *previous.values()]
    )
    block_summaries = (
        with_block.filter("_block IS NOT NULL")
        .groupBy(*block_keys)
        .agg(
            *aliased_columns(
                **{
                    f"_{name}": f"sum({expr})"
                    for name, expr in {**sums, **group_sums}.items()
                }
            ),
            *aliased_columns(_last=f"max(struct({last_row_fields}))"),
        )
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    prior_blocks_window = f"({partition_clause} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    cross_block_exprs = {
        **{f"_{name}": f"sum(_{name}) OVER {prior_blocks_window}" for name in sums},
        **{
            f"_{name}": f"lag(_last.{expr}) OVER ({partition_clause} ORDER BY _block)"
            for name, expr in previous.items()
        },
        **{name: f"sum(_{name}) OVER ({partition_clause})" for name in group_sums},
    }

    block_window = f"PARTITION BY {', '.join(block_keys)} ORDER BY {', '.join(order)}"
    within_block_exprs = {
        **{
            name: f"sum({expr}) OVER ({block_window} ROWS UNBOUNDED PRECEDING)"
            for name, expr in sums.items()
        },
        **{
            name: f"lag({expr}) OVER ({block_window})"
            for name, expr in previous.items()
        },
    }
    block_offsets = block_summaries.select(
        *block_keys, *aliased_columns(**cross_block_exprs)
    )
    joined = with_block.select("*", *aliased_columns(**within_block_exprs)).join(
        block_offsets, block_keys, "left"
    )
    return joined.select(
        *df.columns,
        *aliased_columns(**{name: f"{name} + coalesce(_{name}, 0)" for name in sums}),
        *aliased_columns(**{name: f"coalesce({name}, _{name})" for name in previous}),
        *group_sums,
    )


def add_range_buckets(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_range``, a block id for ``add_running_totals`` that gives balanced blocks for any value distribution.

    Range boundaries are sampled from the ascending expressions in ``order``. The result is staged because
    a retried task could otherwise see different boundaries from the rest of the job.
    """
    partitioned = df.repartitionByRange(*map(F.expr, order))
    return stage(
        partitioned.select("*", *aliased_columns(_range="spark_partition_id()"))
    )


def add_row_numbers(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number, sorted by the ascending expressions in ``order``, which must have no ties."""
    return add_running_totals(
        add_range_buckets(df, order), [], order, "_range", {output_col: "1"}
    ).drop("_range")
