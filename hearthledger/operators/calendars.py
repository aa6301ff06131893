"""Date spines and gap filling for days and years with no activity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import literal, aliased_columns


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, output_col: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    days = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        *aliased_columns(**{output_col: f"date_add({literal(start_date)}, int(id))"})
    )


def fill_missing_years(
    df: DataFrame, key: str, last_year: int, measures: Sequence[str]
) -> DataFrame:
    """Fill gaps so each key has a row for every ``fiscal_year`` from its first through ``last_year``.

    ``df`` must have at most one row per key and year, none later than ``last_year``. In added rows the
    ``measures`` are zero and all other columns are forward-filled.
    """
    next_year_expr = f"lead(fiscal_year, 1, {last_year + 1}) OVER (PARTITION BY {key} ORDER BY fiscal_year)"
    exploded = df.select("*", *aliased_columns(_following=next_year_expr)).selectExpr(
        "*", "explode(sequence(fiscal_year, _following - 1)) AS _year"
    )
    fill_exprs = {name: f"if(_year = fiscal_year, {name}, 0)" for name in measures} | {
        "fiscal_year": "_year"
    }
    return exploded.select(
        *aliased_columns(**{name: fill_exprs.get(name, name) for name in df.columns})
    )
