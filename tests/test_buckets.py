"""Tests for the data shuffled during a warehouse rebuild."""

import re
from dataclasses import replace
from decimal import Decimal

import pytest
from hearthledger.model.eligibility import AMOUNT_COLUMNS, pack_amounts, unpack_amounts
from tests.compare import collect_sorted_rows


def test_packed_amounts_round_trip_losslessly(spark):
    rows = [
        (None,) * 5,
        (
            Decimal("9" * 36 + ".99"),
            Decimal("-0.01"),
            Decimal(0),
            None,
            Decimal("12.50"),
        ),
    ]
    amounts_df = spark.createDataFrame(
        rows, ", ".join(f"{name} decimal(38, 2)" for name in AMOUNT_COLUMNS)
    )
    assert collect_sorted_rows(
        unpack_amounts(pack_amounts(amounts_df))
    ) == collect_sorted_rows(amounts_df)
