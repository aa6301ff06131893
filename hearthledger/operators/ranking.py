"""Selection of the top-ranked row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, sorted by the SQL sort expressions in ``order``.

    Spark applies a top-one filter on both sides of the shuffle, so even a very large group shuffles only
    one row from each input split.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}) AS _place"
    return df.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")
