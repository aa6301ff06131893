"""Approximate reports that use mergeable sketches, where exact results would need a shuffle per aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import aliased_columns
from hearthledger.functions.text import is_populated
from hearthledger.operators.running import add_row_numbers
from hearthledger.plans.giving_model import GivingModel
from hearthledger.settings import DEFAULTS, Settings

# HyperLogLog with 2^14 registers: at most 16 KB, a standard error of 0.8 %, near exact for small counts.
_HOUSEHOLD_SKETCH = "hll_sketch_agg(household_id, 14)"

REACH_TABLE = "household_reach_sketches"

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000


def estimate_distinct_count(sketch: str) -> str:
    """Return a SQL expression for an HLL sketch's distinct count estimate, independent of row order.

    A sketch also keeps an order-dependent running estimate. Merging the sketch with itself discards it.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def approx_household_reach(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct giving households per fund and year, per fund, per year and overall.

    One sketch per fund and year is persisted. Applying ``hll_union_agg`` to any subset of those rows
    estimates its distinct households without rescanning the gifts.
    """
    model = GivingModel.open(spark, source_dir, settings)
    sketches = (
        model.household_lines.filter(
            f"fiscal_year IS NOT NULL AND {is_populated('designation')}"
        )
        .groupBy("designation", "fiscal_year")
        .agg(*aliased_columns(line_count="count(*)", sketch=_HOUSEHOLD_SKETCH))
    )
    return (
        model.warehouse.table(REACH_TABLE)
        .replace(sketches)
        .read()
        .cube("designation", "fiscal_year")
        .agg(
            *aliased_columns(
                grain="array('designation_year', 'designation', 'year', 'all')[grouping_id()]",
                line_count="sum(line_count)",
                households=estimate_distinct_count("hll_union_agg(sketch)"),
            )
        )
        .select("grain", "designation", "fiscal_year", "line_count", "households")
    )


def approx_gift_percentiles(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate gift amount percentiles per year and channel, for setting ask amounts.

    The row with a null ``gift_source`` covers all channels for that year.
    """
    gifts = GivingModel.open(spark, source_dir, settings).sourced_gifts
    group_keys = ["fiscal_year", "gift_source"]
    fractions = ", ".join(str(percent / 100) for percent in PERCENTILES)
    return (
        gifts.groupingSets([group_keys, group_keys[:1]], *group_keys)
        .agg(
            *aliased_columns(
                gifts="count(*)",
                sizes=f"percentile_approx(amount, array({fractions}), {PERCENTILE_ACCURACY})",
            )
        )
        .select(
            *group_keys,
            "gifts",
            *aliased_columns(
                **{
                    f"p{percent}": f"sizes[{i}]"
                    for i, percent in enumerate(PERCENTILES)
                }
            ),
        )
    )


def approx_audience_overlap(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the household overlap of each pair of initiatives, across programmes and years.

    Gifts are aggregated to one sketch per initiative, which avoids a household-level self-join. Each pair
    is joined to its two sketches by row number. The overlap follows from inclusion-exclusion: the sum
    of the two audience sizes minus the size of their union.
    """
    lines = GivingModel.open(spark, source_dir, settings).household_lines.filter(
        is_populated("intv_cd")
    )
    audiences = add_row_numbers(
        lines.groupBy("intv_cd").agg(*aliased_columns(sketch=_HOUSEHOLD_SKETCH)),
        ["intv_cd"],
        "place",
    )

    def alias_audiences(suffix: str) -> DataFrame:
        columns = {
            "place": "place",
            "initiative": "intv_cd",
            "sketch": "sketch",
            "size": estimate_distinct_count("sketch"),
        }
        return audiences.select(
            *aliased_columns(
                **{f"{column}_{suffix}": expr for column, expr in columns.items()}
            )
        )

    index_pairs = audiences.filter("place > 1").selectExpr(
        "explode(sequence(1, place - 1)) AS place_a", "place AS place_b"
    )
    union_size = estimate_distinct_count("hll_union(sketch_a, sketch_b)")
    return (
        index_pairs.repartition(spark.sparkContext.defaultParallelism)
        .join(alias_audiences("a"), "place_a")
        .join(alias_audiences("b"), "place_b")
        .select(
            "*",
            *aliased_columns(
                households_either=f"least(greatest({union_size}, size_a, size_b), size_a + size_b)"
            ),
        )
        .select(
            "initiative_a",
            "initiative_b",
            "households_either",
            *aliased_columns(households_both="size_a + size_b - households_either"),
        )
    )
