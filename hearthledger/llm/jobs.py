"""Jobs that run each operator with production settings on its full input table in a corpus directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding, label). Where an
operator outputs text or tokens, its job returns digests instead, which are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import aliased_columns
from hearthledger.llm.bpe import decode_tokens, encode_texts
from hearthledger.llm.chat import render_conversations
from hearthledger.llm.decontamination import flag_contaminated
from hearthledger.llm.embedding_dedup import find_near_duplicate_vectors
from hearthledger.llm.lm_scoring import cross_entropy_difference
from hearthledger.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from hearthledger.llm.sharding import assign_shards
from hearthledger.llm.simhash import find_near_duplicate_groups
from hearthledger.llm.suffix_dedup import remove_repeated_bytes
from hearthledger.llm.tables import (
    IS_HELD_OUT,
    repartition_if_small,
    read_table,
    read_training_labels,
    with_labels,
)
from hearthledger.llm.tasks import TEXT_BYTES
from hearthledger.llm.token_counts import length_histogram, matching_quantiles_sql

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
PASSAGE_WORDS = 51
REPORTED_QUANTILES = (0, 0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 1)


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def token_length_histogram(
    spark: SparkSession, corpus_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each token length's document count, corpus totals, quantiles and retention at that context limit."""
    histogram = length_histogram(_read_documents(spark, corpus_dir), tokenizer_file)
    return histogram.select(
        "*", *aliased_columns(quantiles=matching_quantiles_sql(REPORTED_QUANTILES))
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being good, with the held-out 25% excluded from training."""
    docs = _read_documents(spark, corpus_dir)
    model = fit_quality_model(
        with_labels(docs, read_training_labels(spark, corpus_dir), "inner")
    )
    prediction_cols = aliased_columns(predicted=f"int(score >= {MIN_QUALITY_SCORE}D)")
    return score_quality(docs, model).select(
        "doc_id", *aliased_columns(held_out=IS_HELD_OUT), "score", *prediction_cols
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain exact or near-exact copies of benchmark items, and report the matches."""
    return flag_contaminated(
        _read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )


def target_likeness(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference, using the documents labelled good as the target."""
    labelled_docs = with_labels(
        _read_documents(spark, corpus_dir),
        read_training_labels(spark, corpus_dir),
        "left",
    )
    return cross_entropy_difference(labelled_docs, in_target="label = 1")


def chat_transcripts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render conversations as ChatML with training spans, dropping any that are a prefix of a longer one."""
    return render_conversations(read_table(spark, corpus_dir, "conversations"))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return each document's removal counts and remaining-text digest.

    ``shares_passage`` is true if more than 50 consecutive words also appear in another document. A shared
    passage shorter than 400 bytes is reported but not removed.
    """
    summary_cols = aliased_columns(
        n_removed="aggregate(removed, 0L, (total, span) -> total + span.stop - span.start)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )
    deduplicated = remove_repeated_bytes(
        _read_documents(spark, corpus_dir), shared_words=PASSAGE_WORDS
    )
    return deduplicated.select("doc_id", "n_bytes", *summary_cols, "shares_passage")


def token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    encoded = encode_texts(
        _read_documents(spark, corpus_dir), tokenizer_file, packed=True
    ).drop("text")
    summary_cols = aliased_columns(
        n_tokens="length(token_ids) DIV 4",
        ids_sha256="sha2(token_ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return decode_tokens(encoded, tokenizer_file).select("doc_id", *summary_cols)


def shard_manifest(
    spark: SparkSession, corpus_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's size, checksum, shard and slot.

    The balancing strategy (``law``) is ``rows``: shard row counts differ by at most one. Assignment therefore
    depends on the other rows, so ``grown_shard``, which requires purely key-based assignment, is null.
    Documents are assigned by ID, so even a very large group of duplicate texts is spread over all shards.
    """
    metric_cols = aliased_columns(
        size=f"length({TEXT_BYTES}) + {RECORD_OVERHEAD_BYTES}L",
        text_crc32=f"crc32({TEXT_BYTES})",
    )
    sharded = assign_shards(
        read_table(spark, corpus_dir, "documents").select("doc_id", *metric_cols),
        shards,
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "hops",
    )


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    groups = find_near_duplicate_groups(_read_documents(spark, corpus_dir))
    return groups.select(
        "doc_id",
        *aliased_columns(fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"),
        "component_id",
    )


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity >= 0.98, connected component and keep flag."""
    return find_near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))
