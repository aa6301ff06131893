"""Read the corpus tables at ``<corpus_dir>/<name>.parquet`` and join labels to the documents that have them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from hearthledger.functions.expressions import aliased_columns
from hearthledger.operators.joins import skew_safe_join
from hearthledger.sources.scratch import stage

# Selects the 25% holdout set, whose labels must not be used for training.
IS_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)"

MAX_BROADCAST_LABELS = 1_000_000


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has too few partitions to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``doc_id`` and the quality ``label`` for labelled documents outside the holdout set."""
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(f"NOT {IS_HELD_OUT}")
        .select("doc_id", *aliased_columns(label="quality"))
    )


def with_labels(
    docs: DataFrame,
    labels: DataFrame,
    how: str,
    max_broadcast_rows: int = MAX_BROADCAST_LABELS,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a 0/1 ``label`` chosen by majority vote of the document's rows in ``labels``.

    Null ids, other label values and tied votes are ignored. The resolved labels are counted first and
    broadcast if there are at most ``max_broadcast_rows``; otherwise the join shuffles the texts.
    """
    votes = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(mean="avg(label)"))
    )
    majority_labels = stage(
        votes.filter("mean != 0.5").select(
            "doc_id", *aliased_columns(label="int(mean > 0.5)")
        )
    )
    if majority_labels.count() <= max_broadcast_rows:
        majority_labels = broadcast(majority_labels)
    return skew_safe_join(docs.select("doc_id", "text"), majority_labels, "doc_id", how)
