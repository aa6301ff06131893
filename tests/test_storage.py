"""Tests for warehouse tables, staging, source validation and CSV import and export."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from hearthledger import Sources, Warehouse
from hearthledger.audits.sources import FAILURE_TABLE, source_validation
from hearthledger.reports.stewardship import renewal_mailing_list
from hearthledger.sources.delimited import CSV_DIALECT, export_list, load_gift_extract
from hearthledger.sources.extracts import SourceSchemaError
from hearthledger.sources.schemas import SOURCE_SCHEMAS
from hearthledger.sources.scratch import shared_root, stage, staged_briefly
from hearthledger.sources.upsert import upsert
from hearthledger.sources.warehouse import Partitioning
from tests.compare import collect_by_key, collect_sorted_rows

TENS_PARTITIONING = Partitioning("tens", "id DIV 10")
HEADER = ",".join(SOURCE_SCHEMAS["gift_details"].names)


@pytest.fixture
def warehouse(spark, stored):
    return Warehouse(spark, stored.warehouse_dir)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert table.read().count() == 3


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(3))
    snapshot = table.read()
    old_folders = table.folders()
    table.replace(spark.range(5))
    assert (snapshot.count(), table.read().count()) == (3, 5)
    assert table.superseded_folders() == old_folders


def test_latest_version_is_found_after_every_append(spark, warehouse):
    table = warehouse.table("numbers")
    assert [
        table.append(spark.range(1), label=batch_id).label() for batch_id in range(9)
    ] == list(range(9))
    assert table.read().count() == 9


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("numbers")
    old_folders = upsert(
        table,
        spark.range(30).selectExpr("id", "'old' AS age"),
        ["id"],
        TENS_PARTITIONING,
    ).folders()
    new_folders = upsert(
        table,
        spark.range(28, 32).selectExpr("id", "'new' AS age"),
        ["id"],
        TENS_PARTITIONING,
    ).folders()
    assert collect_by_key(table.read(), "id", "age") == {
        row_id: "old" if row_id < 28 else "new" for row_id in range(32)
    }
    assert (new_folders[:2], table.superseded_folders()) == (
        old_folders[:2],
        old_folders[2:],
    )


def test_write_rejects_partition_and_schema_mismatches(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(30), TENS_PARTITIONING)
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_partitions(spark.range(15), [0])
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))
    assert table.read().count() == 30


def test_stage_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_stage_splits_large_rows_into_multiple_row_groups(spark):
    session = spark.newSession()
    session.conf.set("parquet.block.size", str(2**20))
    payload_expr = "array_join(transform(sequence(1, 4000), n -> sha2(concat(id, ':', n), 256)), '') AS noise"
    (file,) = stage(
        session.range(40, numPartitions=1).selectExpr(payload_expr)
    ).inputFiles()
    metadata = pq.read_metadata(file)
    assert metadata.num_rows == 40 and metadata.num_row_groups >= 5


def test_temporary_staging_dir_is_removed_on_exit(spark):
    with staged_briefly(spark.range(3), spark) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.exists() and staged_df.count() == 3
    assert not staging_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(fake_spark)


def test_all_schema_errors_are_reported_together(spark, office, tmp_path):
    del office.rows["account_master"]
    source_dir = office.write(tmp_path)
    feed = pq.read_table(tmp_path / "tx_data.parquet").drop_columns(["gift_no"])
    pq.write_table(
        feed.rename_columns({"gift_source": "gift_no"}), tmp_path / "tx_data.parquet"
    )
    expected_error = "account_master is missing; tx_data.gift_no is string, not bigint; tx_data.gift_source is missing"
    with pytest.raises(SourceSchemaError, match=expected_error):
        source_validation(spark, source_dir)


def test_invalid_source_rows_are_stored_with_check_name(
    spark, office, tmp_path, stored, warehouse
):
    office.gift("ORG1", "2025-01-01")
    office.gift("ORG1", None, fund=None)
    source_validation(spark, office.write(tmp_path), stored)
    stored_failures = warehouse.table(FAILURE_TABLE).read()
    failures = stored_failures.selectExpr(
        "check_name", "get_json_object(source_row, '$.gift_no')"
    )
    assert collect_sorted_rows(failures) == [
        ("gift_date_missing", "2"),
        ("gift_without_line", "2"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_extract_round_trip_preserves_text(
    spark, office, tmp_path, warehouse, line_end
):
    # Synthetic edge cases that CSV round trips often corrupt.
    edge_cases = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b,c',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
    ]
    edge_cases += ["\\", '\\"', "#x", "\\N", "é😀", "a\0b"]
    for text in edge_cases:
        office.gift(
            "A",
            "1900-01-01",
            "-0.01",
            gift_type=text,
            tender_type=text,
            session_no=text or "007",
        )
    gifts = Sources(spark, office.write(tmp_path))["gift_details"]
    if line_end == CSV_DIALECT["lineSep"]:
        gifts.write.options(**CSV_DIALECT).csv(str(tmp_path / "extract"))
    else:
        with open(tmp_path / "extract", "w", encoding="utf-8", newline="") as file:
            csv.writer(file, quoting=csv.QUOTE_STRINGS).writerows(
                [gifts.columns, *collect_sorted_rows(gifts)]
            )

    for _ in range(2):
        result = load_gift_extract(spark, str(tmp_path / "extract"), warehouse)
        assert collect_sorted_rows(result.gifts.read()) == collect_sorted_rows(gifts)
        assert result.quarantine.read().isEmpty()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_rows_are_quarantined(spark, tmp_path, warehouse, line_end):
    # Synthetic records; all but the first are deliberately malformed.
    records = {
        "01,1,2024-02-29,5,,N,ORG,ORG,G,,CC": None,
        "01,2,2023-02-29,n/a,1.00,N,ORG,ORG,G,,CC": "gift_dt",
        "01,3,2024-7,1.00,1.00,N,ORG,ORG,G,,CC": "gift_dt",
        "01,4,2024-01-01,1.005,1.00,N,ORG,ORG,G,,CC": "gift_amt",
        '01,5,2024-01-01,1.00,"1,000",N,ORG,ORG,G,,CC': "gift_amt_entry",
        "01,,2024-01-01,1.00,1.00,N,ORG,ORG,G,,CC": "gift_no",
        '"01","6","0000-00-00",1.00,1.00,N,ORG,ORG,"a ""b"",\nc",,"CC"': "gift_dt",
        "01,7,2024-01-01": "record",
        "01,8,2024-01-01,1.00,1.00,N,ORG,ORG,G,,CC,extra": "record",
    }
    (tmp_path / "gifts.csv").write_bytes(
        line_end.join([HEADER, *records, "", ""]).encode()
    )

    result = load_gift_extract(spark, str(tmp_path / "gifts.csv"), warehouse)
    malformed_records = {
        text: bad_field for text, bad_field in records.items() if bad_field
    }
    assert (
        collect_by_key(result.quarantine.read(), "raw_text", "bad_field")
        == malformed_records
    )
    assert collect_sorted_rows(result.gifts.read())[0][:5] == (
        "01",
        1,
        date(2024, 2, 29),
        Decimal(5),
        None,
    )
    assert collect_by_key(
        result.outcomes().groupBy("outcome").count(), "outcome", "count"
    ) == {"loaded": 1, "quarantined": 8}


def test_extract_with_mismatched_header_is_rejected(spark, tmp_path, warehouse):
    swapped_header = HEADER.replace(
        "gift_amt,gift_amt_entry", "gift_amt_entry,gift_amt"
    )
    (tmp_path / "gifts.csv").write_text(
        f"{swapped_header}\n01,1,2024-01-01,1.00,2.00,N,ORG,ORG,G,,CC\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_gift_extract(spark, str(tmp_path / "gifts.csv"), warehouse)
    assert not warehouse.table("gift_details").exists()


def test_mailing_export_is_partitioned_by_segment_and_overwritten(
    spark, office, tmp_path, stored, warehouse
):
    def read_export() -> dict[str, list[str]]:
        export_dir = Path(warehouse.location, "renewal_mailing_list")
        return {
            str(file.parent.relative_to(export_dir)): file.read_text().splitlines()
            for file in export_dir.rglob("*.csv")
        }

    for emplid, gift_date in {"007": "2025-06-30", "008": "2024-06-30"}.items():
        office.person(emplid, postal="00501")
        office.gift(emplid, gift_date)
    renewal_mailing_list(spark, office.write(tmp_path / "first"), stored)
    header = '"household_id","emplid","postal","last_gift_dt","last_amount"'
    assert read_export() == {
        "segment=last_year": [header, '"007","007","00501","2025-06-30","100.00"'],
        "segment=year_before": [header, '"008","008","00501","2024-06-30","100.00"'],
    }

    office.add("crm_person_codes", emplid="008", code_set="SERVICE", code=" dnm")
    renewal_mailing_list(spark, office.write(tmp_path / "second"), stored)
    assert list(read_export()) == ["segment=last_year"]


def test_export_does_not_overwrite_unrelated_folder(spark, warehouse):
    Path(warehouse.location, "letters").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not an earlier export"):
        export_list(
            spark.range(1).selectExpr("id", "1 AS segment"),
            warehouse,
            "letters",
            "segment",
        )


def test_compaction_limits_folder_count_and_skips_large_folder(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(50_000))
    [large_folder] = table.folders()
    for batch_id in range(12):
        table.append(spark.range(1), batch_id).compact(lambda df: df.coalesce(1))
    assert table.folders()[0] == large_folder and len(table.folders()) <= 5
    assert (table.read().count(), table.label()) == (50_012, 11)
