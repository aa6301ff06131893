"""Tests for shared SQL expression helpers and settings validation."""

from datetime import date
from decimal import Decimal

import pytest

from hearthledger import Settings
from hearthledger.functions.expressions import literal
from hearthledger.functions.fiscal import FiscalCalendar, parse_year_label, year_label
from hearthledger.functions.text import normalise_street, descending_sort_key


def evaluate(spark, *expressions: str) -> list:
    return list(spark.range(1).selectExpr(*expressions).first())


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "line\nbreak",
        -3,
        1e-7,
        Decimal("-0.10"),
        date(1900, 1, 1),
        None,
    ]
    assert evaluate(spark, *map(literal, values)) == values


@pytest.mark.parametrize("start_month", [1, 2, 7, 12])
def test_fiscal_years_agree_in_python_and_sql(spark, start_month):
    calendar = FiscalCalendar(start_month)
    first_day = calendar.first_day(2024)
    last_day = calendar.last_day(2024)
    assert (
        first_day.month,
        last_day.year,
        calendar.year_of(first_day),
        calendar.year_of(last_day),
    ) == (start_month, 2024, 2024, 2024)
    expr_builders = (calendar.year_sql, calendar.quarter_sql, calendar.month_sql)
    boundary_exprs = [
        build_expr(literal(day))
        for build_expr in expr_builders
        for day in (first_day, last_day)
    ]
    assert evaluate(spark, calendar.first_day_sql("2024"), *boundary_exprs) == [
        first_day,
        2024,
        2024,
        1,
        4,
        1,
        12,
    ]


def test_year_labels_handle_century_boundary(spark):
    assert evaluate(spark, year_label("2000"), year_label("2026")) == [
        "1999-00",
        "2025-26",
    ]
    assert evaluate(spark, parse_year_label("'1999-00'")) == [2000]


def test_descending_sort_key_reverses_string_order(spark):
    values = ["", " ", "O", "P", "P\0", "PP", "p", "é", "😀"]
    keys = evaluate(spark, *(descending_sort_key(literal(value)) for value in values))
    assert keys == sorted(set(keys), reverse=True)


def test_normalise_street_abbreviates_only_whole_word_suffixes(spark):
    streets = [" 1  elm,\tStreet. ", "1 Elmstreet", "1 Court Road", "lane", "1 straße"]
    expected = ["1 ELM ST", "1 ELMSTREET", "1 COURT RD", "LN", "1 STRAßE"]
    assert (
        evaluate(spark, *(normalise_street(literal(street)) for street in streets))
        == expected
    )


@pytest.mark.parametrize(
    "rules",
    [
        {"fiscal_start_month": 13},
        {"reported_years": 0},
        {"major_amount": 500},
        {"read_stored": True},
    ],
)
def test_invalid_settings_are_rejected(rules):
    with pytest.raises(ValueError):
        Settings(**rules)
