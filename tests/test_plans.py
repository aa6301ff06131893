"""Tests for physical plan properties that determine how the jobs perform at scale."""

import re

import pytest

from hearthledger import GivingModel
from hearthledger.model.credit import with_household
from hearthledger.model.gift_fact import WindowSessions
from hearthledger.reports.channels import appeal_performance


@pytest.fixture
def executed_plan(session_options, capsys):
    """Disable automatic broadcast joins and provide a function that executes a DataFrame and returns its final plan."""
    session_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def find_table_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


def test_household_lookup_uses_skew_join_for_hot_key(
    spark, sample_dir, executed_plan, session_options
):
    session_options(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    people = GivingModel.open(spark, sample_dir).people
    gifts = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, ' ', lpad(string(id), 10, '0')) AS emplid",
        "md5(string(id)) AS donor_id",
    )
    plan = executed_plan(with_household(gifts, people).selectExpr("max(household_id)"))
    assert "SortMergeJoin(skew=true)" in plan


def test_lifecycle_scans_gifts_once_for_all_years(spark, sample_dir, executed_plan):
    plan = executed_plan(GivingModel.open(spark, sample_dir).lifecycle_status)
    [gift_scan], [line_scan] = find_table_scans(plan, "gift_details"), find_table_scans(
        plan, "gift_designations"
    )
    assert len(find_table_scans(plan, "gift_recognition")) == 1
    assert (
        "EqualTo(adjustment_flg,N)" in gift_scan
        and "LessThanOrEqual(gift_dt,2025-11-15)" in gift_scan
    )
    assert line_scan.endswith(
        "ReadSchema: struct<session_no:string,gift_no:bigint,designation:string>"
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_gift_table_ranks_recognition_once_and_pushes_down_date_filter(
    spark, sample_dir, executed_plan
):
    plan = executed_plan(GivingModel.open(spark, sample_dir).gift_household_lifecycle)
    assert len(find_table_scans(plan, "gift_recognition")) == 1
    assert (
        sum(
            "motivation_cd" not in scan
            for scan in find_table_scans(plan, "gift_designations")
        )
        == 1
    )
    [wide_scan] = [
        scan for scan in find_table_scans(plan, "gift_details") if "tender_type" in scan
    ]
    assert "GreaterThanOrEqual(gift_dt,2021-07-01)" in wide_scan
    assert "Broadcast" not in plan


def test_lines_are_filtered_to_date_window_without_shuffle(
    spark, sample_dir, executed_plan, session_options
):
    session_options({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    model = GivingModel.open(spark, sample_dir)
    gifts = model.cash_gifts.filter("gift_dt >= '2021-07-01'")
    lines = model.sources["gift_designations"]
    filtered_lines = WindowSessions(
        gifts, model.sources["gift_sessions"], model.anchor.window_start
    ).narrow(lines)
    plan = executed_plan(filtered_lines)
    assert "hashpartitioning" not in plan and "GreaterThanOrEqual(session_no," in plan
    assert (
        filtered_lines.count()
        < 1.2 * lines.join(gifts, "session_no", "left_semi").count()
        < 0.6 * lines.count()
    )


@pytest.mark.parametrize(("with_report", "most_shuffles"), [(False, 20), (True, 23)])
def test_gift_table_limits_shuffle_count_and_key_width(
    spark, sample_dir, executed_plan, session_options, with_report, most_shuffles
):
    session_options({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    gift_table = GivingModel.open(spark, sample_dir).gift_household_lifecycle
    plan = executed_plan(
        appeal_performance(spark, sample_dir) if with_report else gift_table
    )
    shuffle_keys = re.findall(r"- Exchange hashpartitioning\((.*)\)", plan)
    assert (
        len(shuffle_keys) <= most_shuffles
        and len(find_table_scans(plan, "gift_details")) <= 3
    )
    assert max(len(set(re.findall(r"#\d+", keys))) for keys in shuffle_keys) <= 9


def test_gift_table_donor_shuffles_exclude_detail_and_channel_columns(
    spark, messy_dir, session_options, capsys
):
    session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    GivingModel.open(spark, messy_dir).gift_household_lifecycle.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    donor_shuffle_inputs = [
        columns for columns in shuffle_inputs if "donor_id" in columns
    ]
    assert donor_shuffle_inputs and not re.search(
        "tender_type|gift_source", "".join(donor_shuffle_inputs)
    )
