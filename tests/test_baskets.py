"""Tests for basket recommendations when a partition spans multiple Arrow batches."""

from hearthledger.operators.baskets import Baskets
from tests.compare import get_physical_plan, collect_sorted_rows


def test_suggestions_are_computed_per_arrow_batch(spark, session_options):
    items_df = spark.range(400).selectExpr(
        "string(id % 60) AS owner", "string(pmod(hash(id), 12)) AS thing"
    )
    baskets = Baskets(items_df, "owner", "thing")
    single_batch_rows = collect_sorted_rows(baskets.suggestions(3))
    session_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    suggestions_df = baskets.suggestions(3)
    assert "GroupsInPandas" not in get_physical_plan(suggestions_df)
    assert (
        len(single_batch_rows) == 180
        and collect_sorted_rows(suggestions_df) == single_batch_rows
    )
