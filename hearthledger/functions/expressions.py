"""General-purpose expression builders for projections and aggregations."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: str | int | float | Decimal | date | None) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(int(value))


def is_in(column: str, values: Iterable[str]) -> str:
    """Return an ``IN`` predicate for ``column``, or SQL ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def as_money(expression: str) -> str:
    """Cast an amount to the decimal type used for all reported totals, replacing null with zero."""
    return f"CAST(coalesce({expression}, 0) AS DECIMAL(28, 2))"


def total(amount: str, condition: str | None = None) -> str:
    """Return the exact sum of ``amount`` over rows matching ``condition``, or zero if there are no values."""
    return as_money(
        f"sum({amount})"
        if condition is None
        else f"sum({amount}) FILTER (WHERE {condition})"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return f"try_divide(double({numerator}), double({denominator}))"


def yes_no(condition: str) -> str:
    """Convert a condition to the warehouse's 'Yes'/'No' flag format. Null maps to 'No'."""
    return f"if({condition}, 'Yes', 'No')"


def sort_key(*columns: str) -> str:
    """Build a struct that sorts by ``columns`` ascending with nulls last.

    Use it with ``min_by`` to select the first row per group. The aggregation combines map-side,
    so a very large group is never sorted in a single task.
    """
    return (
        "struct(" + ", ".join(f"isnull({column}), {column}" for column in columns) + ")"
    )
