"""Stage intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hearthledger.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default Parquet first checks the row group size after 100 rows, which is too late for multi-megabyte rows.
_EARLY_PAGE_SIZE_CHECK_OPTIONS = {"parquet.page.size.row.check.min": "1"}


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='hearthledger-')}"


def new_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/hearthledger-{purpose}-{uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to Parquet files that are deleted on application exit, and read them back.

    This truncates the lineage like a checkpoint. Parquet also gives downstream steps column pruning
    and accurate size statistics, which Spark uses to decide whether to broadcast the result.
    """
    spark = rows.sparkSession
    return _materialize_to_parquet(
        TemporaryFolder(spark, new_location(spark, "stage")), rows, spark
    )


@contextmanager
def staged_briefly(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Stage ``rows`` until the context exits, reading them with ``spark`` even if another session created them."""
    staging_dir = TemporaryFolder(spark, new_location(spark, "stage"))
    try:
        yield _materialize_to_parquet(staging_dir, rows, spark)
    finally:
        staging_dir.remove()


def _materialize_to_parquet(
    staging_dir: TemporaryFolder, rows: DataFrame, spark: SparkSession
) -> DataFrame:
    # Shuffle files are not reused after the write, so let Spark delete them immediately to free disk space.
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.options(**_EARLY_PAGE_SIZE_CHECK_OPTIONS).mode("append").parquet(
            staging_dir.location
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return spark.read.schema(rows.schema).parquet(staging_dir.location)
