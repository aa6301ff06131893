"""Check that corpus jobs return the same rows when Spark recomputes lost shuffle output."""

import pytest

from hearthledger.llm import jobs
from tests.losses import assert_recovers_from_shuffle_loss

SHUFFLE_JOBS = [
    jobs.token_length_histogram,
    jobs.quality_scores,
    jobs.benchmark_leaks,
    jobs.target_likeness,
    jobs.chat_transcripts,
    jobs.repeated_passages,
    jobs.shard_manifest,
    jobs.near_duplicate_documents,
    jobs.near_duplicate_embeddings,
]


@pytest.mark.parametrize("job", SHUFFLE_JOBS)
def test_results_are_unchanged_after_shuffle_loss(
    spark, data_dir, session_options, job
):
    assert_recovers_from_shuffle_loss(
        spark, session_options, lambda: job(spark, str(data_dir / "sf0.001"))
    )
