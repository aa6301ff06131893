"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Each result is materialised in shared storage, so executor loss never recomputes an earlier
stage. See each operator for its handling of null, empty and duplicate rows. Extra columns pass
through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from hearthledger.llm.bpe import encode_and_verify
from hearthledger.llm.decontamination import drop_contaminated
from hearthledger.llm.quality import fit_quality_model, filter_by_score
from hearthledger.llm.simhash import drop_near_duplicates
from hearthledger.llm.suffix_dedup import remove_repeats
from hearthledger.llm.tables import (
    repartition_if_small,
    read_table,
    read_training_labels,
    with_labels,
)
from hearthledger.sources.scratch import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is scored as empty text, and duplicate rows get the same result. If there are no labels,
    all rows are kept.
    """
    docs = repartition_if_small(docs)
    return filter_by_score(
        docs,
        fit_quality_model(
            with_labels(docs, read_training_labels(spark, sf_dir), "inner")
        ),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and blank texts form one group, null ids sort last, and identical rows are deduplicated.
    """
    return drop_near_duplicates(repartition_if_small(docs), shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes or 51 words, and recompute ``n_chars``.

    A document is dropped only if all of its text is removed. Null and empty texts are kept.
    """
    deduplicated_df = remove_repeats(
        repartition_if_small(docs), min_bytes=400, min_words=51
    )
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item.

    Each row is evaluated on its own text, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the original text).

    All rows are kept, and null text yields no tokens. Existing columns with these names are overwritten.
    """
    return encode_and_verify(repartition_if_small(docs)).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the corpus directory ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
