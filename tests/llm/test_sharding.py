import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from hearthledger.llm.jobs import shard_manifest
from hearthledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import table, sort_rows, with_conflicting_columns


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assignment_matches_sequential_consistent_hashing(spark):
    keys_df = spark.range(1003).toDF("doc_id")
    ring = sorted(
        spark.sql(
            "SELECT xxhash64('ring', int(id DIV 3), id % 3), int(id DIV 3) FROM range(21)"
        ).collect()
    )
    key_hashes = keys_df.selectExpr("xxhash64(doc_id)", "doc_id").collect()
    pending = sorted(
        (bisect_left(ring, (key_hash,)) % len(ring), key_hash, key)
        for key_hash, key in key_hashes
    )
    load, expected, hops = Counter(), [], 0
    while pending:
        batch, pending = pending, []
        for ring_index, key_hash, key in batch:
            shard = ring[(ring_index + hops) % len(ring)][1]
            if load[shard] < 143 + (shard < 2):
                expected.append((key, shard, load[shard], hops))
                load[shard] += 1
            else:
                pending.append((ring_index, key_hash, key))
        hops += 1
    assert hops > 1 and sort_rows(
        assign_shards(keys_df, 7, virtual_nodes=3)
    ) == sort_rows(expected)


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.08), (0.25, 0.035)])
def test_adding_a_shard_reassigns_few_keys(spark, slack, most_moved):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(assign_shards(keys_df, n, slack=slack).select("doc_id", "shard").collect())
        for n in (40, 41)
    )
    assert max(Counter(before.values()).values()) <= 500 * (1 + slack)
    assert sum(before[key] != after[key] for key in before) <= most_moved * len(before)


def test_balances_edge_case_rows_and_hot_key(spark, session_options):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *[(1, "same")] * 300,
        *[(None, None)] * 50,
        (2, ""),
        (3, "long " * 500_000),
        *((n, "t") for n in range(99)),
    ]
    assignments = assign_shards(
        with_conflicting_columns(table(spark, rows), "arc", "row", "shard"), 7
    ).collect()
    assert_shards_balanced_and_contiguous(assignments, 7)
    assert sort_rows(row[:4] for row in assignments) == sort_rows(
        (*row, "own arc", "own row") for row in rows
    )


@pytest.mark.parametrize("row_count", [0, 3])
def test_fewer_rows_than_shards(spark, row_count):
    assignments = assign_shards(
        table(spark, [(n, "t") for n in range(row_count)]), 40
    ).collect()
    assert len(assignments) == row_count
    assert_shards_balanced_and_contiguous(assignments, 40)


def test_shard_files_are_sorted_by_slot(spark, tmp_path, session_options):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_job_reports_size_checksum_and_shard_for_every_document(spark, sample_dir):
    manifest = shard_manifest(spark, sample_dir).collect()
    assert_shards_balanced_and_contiguous(manifest, 40)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = [
        (doc.doc_id, len(doc.text.encode()) + 16, zlib.crc32(doc.text.encode()), "rows")
        for doc in docs
    ]
    assert sort_rows(row[:4] for row in manifest) == sort_rows(expected)
