"""Upsert into stored tables by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hearthledger.operators.joins import skew_safe_join
from hearthledger.sources.warehouse import Partitioning, PartitionValue, StoredTable


def _bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which becomes a new table's fixed bucket count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_by_household(spark: SparkSession) -> Partitioning:
    return Partitioning(
        "bucket", f"pmod(xxhash64(household_id), {_bucket_count(spark)})", gather=True
    )


def partition_by_gift_number(spark: SparkSession) -> Partitioning:
    """Bucket by ranges of consecutive gift numbers, so gifts entered together affect few partitions."""
    return Partitioning(
        "bucket", f"pmod(shiftright(gift_no, 16), {_bucket_count(spark)})", gather=True
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost blocks are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_affected_partitions(
    table: StoredTable, rows: DataFrame
) -> list[PartitionValue]:
    return [
        row[0]
        for row in rows.selectExpr(table.current().partitioning.expression)
        .distinct()
        .collect()
    ]


def read_matching_rows(table: StoredTable, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns, which must determine a row's partition."""
    return skew_safe_join(
        table.read(get_affected_partitions(table, keys)),
        keys,
        keys.columns,
        "left_semi",
    )


def replace_rows_by_key(
    table: StoredTable,
    partitions: Sequence[PartitionValue],
    keys: DataFrame,
    rows: DataFrame,
    label: str | int | None = None,
) -> StoredTable:
    """Atomically delete the existing rows that match ``keys`` and insert ``rows``.

    ``partitions`` must list every partition with a delete or insert; no others are read or written.
    """
    if not partitions:
        return table
    unchanged_rows = skew_safe_join(
        table.read(partitions), keys, keys.columns, "left_anti"
    )
    return table.replace_partitions(unchanged_rows.unionByName(rows), partitions, label)


def upsert(
    table: StoredTable,
    rows: DataFrame,
    key_cols: Sequence[str],
    partitioning: Partitioning,
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    label: str | int | None = None,
) -> StoredTable:
    """Insert ``rows``, replacing any existing rows with the same keys.

    :param partitioning: used if the table does not exist yet; it may reference only the key columns.
    :param merge_fn: if given, receives the union of new and matching existing rows and returns the rows to write.
    """
    if not table.exists():
        return table.replace(rows, partitioning, label)
    with cached(rows):
        partitions = get_affected_partitions(table, rows)
        changed_keys = rows.select(*key_cols)
        if merge_fn is not None:
            rows = merge_fn(
                skew_safe_join(
                    table.read(partitions), changed_keys, key_cols, "left_semi"
                ).unionByName(rows)
            )
        return replace_rows_by_key(table, partitions, changed_keys, rows, label)
