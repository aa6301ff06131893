"""Tests for the partitioning of gift recognition rows."""

import re

from hearthledger.model.credit import with_household
from hearthledger.streaming import gifts
from tests.compare import assert_matches_definition, collect_by_key


def test_missing_person_ids_join_correctly_without_skew(spark, session_options):
    session_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    people_df = spark.sql(
        "VALUES (' ', 'blank'), ('A', 'A-B') AS (emplid, household_id)"
    )
    emplid_expr = "CASE id % 10 WHEN 0 THEN 'A' WHEN 1 THEN NULL ELSE ' ' END AS emplid"
    recognition_df = spark.range(4_000).selectExpr(
        "id AS gift_no", emplid_expr, "'ORG1' AS donor_id"
    )
    joined_df = with_household(recognition_df, people_df, spread_by="gift_no")
    household_counts = collect_by_key(
        joined_df.groupBy("household_id").count(), "household_id", "count"
    )
    assert household_counts == {"A-B": 400, "ORG1": 400, "blank": 3_200}
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_by_key(partition_counts_df, "task", "count").values()) < 2_000


def test_partition_count_scales_with_batch_size(
    spark, office, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(gifts, "CLAIMS_PER_TASK", 2)
    num_gifts = spark.sparkContext.defaultParallelism + 2
    for _ in range(num_gifts):
        office.gift("ORG1", "2025-09-01")
    source_dir = office.write(tmp_path)
    assert_matches_definition(
        gifts.stream_gift_credits(spark, source_dir), "stream_gift_credits", source_dir
    )
    assert re.findall(
        r"hashpartitioning\(gift_no#\w+, session_no#\w+, (\d+)\)", written_plans[-1]
    ) == [str(num_gifts + 1)]
