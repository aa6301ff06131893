import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from hearthledger.llm.jobs import target_likeness
from hearthledger.llm.lm_scoring import (
    FAN_OUT,
    cross_entropy_difference,
    shards_per_hop,
)
from hearthledger.llm.tables import IS_HELD_OUT
from tests.llm.corpus import generate_text, table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string, chosen boolean"


def reference_leave_one_out_losses(rows, prior):
    """Compute each document's losses by retraining both models with that document left out."""
    docs = [
        [*re.findall(rb"[0-9a-z\x80-\xff]+|\S", (text or "").encode().lower()), "end"]
        for _, text, _ in rows
    ]
    target_indices = [doc_index for doc_index, row in enumerate(rows) if row[2]]
    target_counts = Counter(
        word for doc_index in target_indices for word in docs[doc_index]
    )
    docs = [
        [word if target_counts[word] >= 2 else "unknown" for word in doc]
        for doc in docs
    ]
    for doc_index, doc in enumerate(docs):
        losses = []
        for indices in (target_indices, range(len(docs))):
            train_docs = [docs[i] for i in indices if i != doc_index]
            unigrams = Counter(word for train_doc in train_docs for word in train_doc)
            bigrams = Counter(
                bigram
                for train_doc in train_docs
                for bigram in pairwise([train_doc[-1], *train_doc])
            )
            scale = unigrams.total() / sum(
                len(docs[i]) for i in target_indices if i != doc_index
            )
            smoothed_total = unigrams.total() + scale * (
                sum(count >= 2 for count in target_counts.values()) + 1
            )
            weight = scale * prior
            probabilities = [
                (
                    bigrams[previous, word]
                    + weight * (unigrams[word] + scale) / smoothed_total
                )
                / (unigrams[previous] + weight)
                for previous, word in pairwise([doc[-1], *doc])
            ]
            losses.append(-sum(map(math.log2, probabilities)) / len(doc))
        yield len(doc), *losses, losses[0] - losses[1]


@pytest.mark.parametrize(
    ("tokens_per_chunk", "fan_out"),
    [(750_000, FAN_OUT), (150, FAN_OUT), (150, 6), (150, 3)],
)
def test_losses_match_leave_one_out_reference(
    spark, tokens_per_chunk, fan_out, session_options
):
    session_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(40)) + ". Ka, LO!", doc_id % 3 == 0)
        for doc_id in range(40)
    ]
    rows += [
        (40, None, True),
        (41, "", None),
        (42, generate_text(rng, 3_000), False),
        *[(43, "ka lo ka lo", True)] * 2,
    ]
    rows.append((None, "ka mi", False))
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "data", "score", "chunk", "in_target"
    )
    result_df = cross_entropy_difference(
        docs_df,
        "chosen",
        prior=20.0,
        tokens_per_chunk=tokens_per_chunk,
        fan_out=fan_out,
    )
    scored = result_df.orderBy(result_df.doc_id.asc_nulls_last()).collect()
    assert [row[:2] for row in scored] == [
        (doc_id, bool(in_target)) for doc_id, _, in_target in rows
    ]
    assert [row[2:] for row in scored] == [
        pytest.approx(row) for row in reference_leave_one_out_losses(rows, 20.0)
    ]


def test_routing_reaches_all_shards_within_fan_out_limit():
    assert shards_per_hop(1, 2) == [1] and shards_per_hop(FAN_OUT, FAN_OUT) == [FAN_OUT]
    assert shards_per_hop(28, 6) == [6, 36] and shards_per_hop(28, 4) == [4, 16, 64]
    assert shards_per_hop(25_000_000, FAN_OUT) == [5_000, 25_000_000]


def test_distinguishes_target_documents_by_word_order(spark):
    forward = "one two three four five "
    backward = "five four three two one "
    rows = [
        *[(0, forward * 9, True)] * 20,
        *[(1, backward * 9, False)] * 60,
        (2, forward * 5, False),
    ]
    rows.append((3, backward * 50_000, False))
    scores = dict(
        cross_entropy_difference(table(spark, rows, DOCUMENT_SCHEMA), "chosen")
        .select("doc_id", "score")
        .collect()
    )
    assert scores[2] < 0 < min(scores[1], scores[3])


def test_empty_target_set_or_empty_input(spark):
    scored = cross_entropy_difference(
        table(spark, [(1, "a b", None), (2, None, False)], DOCUMENT_SCHEMA), "chosen"
    ).collect()
    assert len(scored) == 2 and all(math.isfinite(row.score) for row in scored)
    assert cross_entropy_difference(
        table(spark, [], DOCUMENT_SCHEMA), "chosen"
    ).isEmpty()


def test_job_scores_held_out_high_quality_documents_closer_to_target(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(IS_HELD_OUT)
    rows = target_likeness(spark, sample_dir).join(labels_df, "doc_id").collect()
    good_scores, bad_scores = (
        [row.score for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert not any(row.in_target for row in rows)
    assert sum(good < bad for good in good_scores for bad in bad_scores) >= 0.75 * len(
        good_scores
    ) * len(bad_scores)
