"""Spark session configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs share most of their generated code, and a single job can fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Gift rows take about 20x their Parquet size in memory, so sorting a default-sized split spills to disk.
SCAN_BYTES = 16 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended configuration, extended or overridden by ``options``.

    The master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the deployment.
    """
    config = {**RECOMMENDED_CONFIG, **(options or {})}
    return SparkSession.builder.appName("hearthledger").config(map=config).getOrCreate()


@contextmanager
def bounded_tasks(spark: SparkSession, partitions: int = 1) -> Iterator[None]:
    """Temporarily use small input splits and at least ``partitions`` shuffle partitions."""
    previous_conf = {
        key: spark.conf.get(key)
        for key in (_MAX_PARTITION_BYTES_KEY, _SHUFFLE_PARTITIONS_KEY)
    }
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, SCAN_BYTES)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        max(partitions, int(previous_conf[_SHUFFLE_PARTITIONS_KEY])),
    )
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)
