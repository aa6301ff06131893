"""Tests for streaming jobs, including out-of-order micro-batches and recovery from mid-batch failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthledger import Warehouse
from hearthledger.jobs import all_jobs
from hearthledger.sources.extracts import SourceSchemaError
from hearthledger.sources.warehouse import StoredTable
from hearthledger.streaming.gifts import stream_channel_feed, stream_daily_giving
from hearthledger.streaming.households import stream_lifecycle_status
from hearthledger.streaming.runner import is_batch_pending
from tests.compare import assert_matches_definition, collect_by_key, collect_sorted_rows
from tests.extracts import source_table
from tests.messy import generate_messy_sources

STREAMED_TABLES = ("gift_details", "gift_recognition", "tx_data")


@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name.startswith("stream_")]
)
def test_stream_is_exactly_once_across_restarts(
    spark, messy_dir, tmp_path, stored, monkeypatch, name
):
    office = generate_messy_sources(seed=1)
    source_dir = tmp_path / "sources"
    rows_by_table = {table: office.rows.pop(table) for table in STREAMED_TABLES}
    office.write(source_dir)
    for table, rows in rows_by_table.items():
        Random(table).shuffle(rows)
        (source_dir / f"{table}.parquet").mkdir()

    def write_chunks(table: str, *chunks: int) -> None:
        for chunk in chunks:
            pq.write_table(
                source_table(table, rows_by_table[table][chunk::3]),
                source_dir / f"{table}.parquet/{chunk}.parquet",
            )

    def run_stream():
        return all_jobs()[name](spark, str(source_dir), stored, files_per_batch=1)

    late_tables = (
        STREAMED_TABLES
        if name == "stream_gift_credits"
        else ("gift_details", "tx_data")
    )
    for table in STREAMED_TABLES:
        write_chunks(table, *range(2 if table in late_tables else 3))

    # Inject a failure after a table publishes the second batch but before Spark commits it to the checkpoint.
    original_publish = StoredTable._publish

    def publish_then_fail(table: StoredTable, *args) -> StoredTable:
        if original_publish(table, *args).label() == 1:
            raise RuntimeError("stopped by the test")
        return table

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "_publish", publish_then_fail)
        run_stream()

    for table in late_tables:
        write_chunks(table, 2)
    assert_matches_definition(run_stream(), name, messy_dir)
    assert_matches_definition(run_stream(), name, messy_dir)


def test_stream_can_start_with_empty_source_dir(spark, tmp_path, stored):
    with pytest.raises(SourceSchemaError):
        stream_channel_feed(spark, str(tmp_path), stored)
    (tmp_path / "tx_data.parquet").mkdir()
    assert stream_channel_feed(spark, str(tmp_path), stored).count() == 0
    pq.write_table(
        source_table("tx_data", [{"session_no": "1", "gift_no": 1}]),
        tmp_path / "tx_data.parquet/0.parquet",
    )
    assert stream_channel_feed(spark, str(tmp_path), stored).count() == 1


def test_stream_ingests_file_with_old_modification_time(spark, tmp_path, stored):
    feed_dir = tmp_path / "tx_data.parquet"
    feed_dir.mkdir()
    for gift_no, days_old in ((1, 0), (2, 500)):
        pq.write_table(
            source_table("tx_data", [{"session_no": "1", "gift_no": gift_no}]),
            feed_dir / f"{gift_no}.parquet",
        )
        mtime = time.time() - days_old * 86_400
        os.utime(feed_dir / f"{gift_no}.parquet", (mtime, mtime))
        assert stream_channel_feed(spark, str(tmp_path), stored).count() == gift_no


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, stored):
    (tmp_path / "tx_data.parquet").mkdir()
    table = Warehouse(spark, stored.warehouse_dir).table("gift_channels")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_channel_feed,
            spark,
            str(tmp_path),
            stored,
            interval="100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for batch_id in range(2):
                pq.write_table(
                    source_table("tx_data", [{"session_no": "1", "gift_no": 1}]),
                    tmp_path / "arriving",
                )
                (tmp_path / "arriving").rename(
                    tmp_path / f"tx_data.parquet/{batch_id}.parquet"
                )
                while query.isActive and table.label() != batch_id:
                    query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().first().deliveries == 2


def test_table_ahead_of_stream_checkpoint_is_rejected(spark, stored):
    table = (
        Warehouse(spark, stored.warehouse_dir)
        .table("totals")
        .replace(spark.range(1), label=5)
    )
    assert (is_batch_pending(table, 5), is_batch_pending(table, 6)) == (False, True)
    with pytest.raises(RuntimeError, match="holds batch 5"):
        is_batch_pending(table, 0)


def test_post_dated_gifts_are_included_when_as_of_date_advances(
    spark, office, tmp_path, stored
):
    for donor, gift_date in [
        ("A", "2025-01-01"),
        ("A", "2025-11-10"),
        ("B", "2025-11-12"),
    ]:
        office.gift(donor, gift_date)
    source_dir = office.write(tmp_path / "sources")
    earlier_status = stream_lifecycle_status(
        spark, source_dir, replace(stored, as_of=date(2025, 11, 1))
    )
    assert collect_sorted_rows(earlier_status) == [
        ("A", 2025, date(2025, 1, 1), "New Last Year", False)
    ]
    assert collect_sorted_rows(stream_lifecycle_status(spark, source_dir, stored)) == [
        ("A", 2025, date(2025, 11, 10), "New Last Year", True),
        ("B", 2026, date(2025, 11, 12), "New Donor", True),
    ]


def test_posted_amount_updates_when_session_is_posted(spark, office, tmp_path, stored):
    office.gift("A", "2025-11-01", sess_status="O")
    for status, posted_amount in [("O", 0), ("P", 100)]:
        office.rows["gift_sessions"][0]["sess_status"] = status
        totals = stream_daily_giving(spark, office.write(tmp_path / "sources"), stored)
        assert collect_by_key(totals, "gift_dt", "amount", "posted_amount") == {
            date(2025, 11, 1): (100, posted_amount)
        }


@pytest.mark.parametrize(
    "name", ["first_gifts", "level_alerts", "gift_credits", "daily_giving"]
)
def test_small_batch_has_bounded_write_amplification(
    spark, sample_dir, tmp_path, stored, name
):
    def run_and_count_stored_rows() -> int:
        all_jobs()[f"stream_{name}"](spark, str(tmp_path), stored)
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(stored.warehouse_dir).rglob("*.parquet")
        )

    gifts = pq.read_table(f"{sample_dir}/gift_details.parquet")
    landing_dir = tmp_path / "gift_details.parquet"
    landing_dir.mkdir()
    for file in Path(sample_dir).iterdir():
        if file.name != landing_dir.name:
            (tmp_path / file.name).symlink_to(file)
    pq.write_table(gifts[:-50], landing_dir / "history.parquet")
    initial_row_count = run_and_count_stored_rows()
    pq.write_table(gifts[-50:], landing_dir / "today.parquet")
    assert (
        initial_row_count > 1_000
        and 0 < run_and_count_stored_rows() - initial_row_count <= 2 * 50
    )
