"""Tests for shuffles and partitioning in the ledger reconciliation joins."""

import re

from hearthledger.audits.gifts import ledger_reconciliation
from tests.compare import get_physical_plan


def test_eligibility_columns_are_pruned_before_shuffle(spark, messy_dir, capsys):
    ledger_reconciliation(spark, messy_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not re.search(
        "business_unit|institution|adjustment_flg|gift_amt_entry",
        "".join(shuffle_inputs),
    )


def test_join_partition_count_scales_with_ledger_size(
    spark, office, tmp_path, monkeypatch
):
    monkeypatch.setattr("hearthledger.audits.gifts.LEDGER_ROWS_PER_TASK", 2)
    for _ in range(10):
        office.gift("A", "2025-09-01")
    plan = get_physical_plan(ledger_reconciliation(spark, office.write(tmp_path)))
    assert (
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
        == [str(5 + spark.sparkContext.defaultParallelism)] * 3
    )
