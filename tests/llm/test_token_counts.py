import math
from fractions import Fraction
from random import Random

import pytest

from hearthledger.llm.jobs import REPORTED_QUANTILES, token_length_histogram
from hearthledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import generate_text, table, sort_rows, with_conflicting_columns


@pytest.fixture(
    scope="module", params=[[None, ""], []], ids=["with empty texts", "without"]
)
def corpus(spark, library_tokenizer, request):
    rng = Random(1)
    texts = [
        *request.param,
        "tie",
        "tie",
        *(
            generate_text(rng, n_words)
            for n_words in [*range(1, 40), 900, 2_000, 30_000]
        ),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "n_tokens", "n_docs"
    )
    return length_histogram(docs_df), sorted(
        len(library_tokenizer.encode(text or "").ids) for text in texts
    )


def expected_truncation_stats(lengths, limit):
    tokens_kept = sum(min(length, limit) for length in lengths)
    return (
        limit,
        sum(length > limit for length in lengths),
        tokens_kept,
        sum(lengths) - tokens_kept,
    )


def test_histogram_matches_brute_force(corpus):
    histogram_df, lengths = corpus
    rows = histogram_df.collect()
    assert sorted(row.n_tokens for row in rows for _ in range(row.n_docs)) == lengths
    for row in rows:
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))
        assert (
            row.n_tokens,
            row.docs_truncated,
            row.tokens_kept,
        ) == expected_truncation_stats(lengths, row.n_tokens)[:3]


def test_computes_truncated_totals_for_every_context_limit(corpus):
    histogram_df, lengths = corpus
    limits = [*range(150), 4_096, 4_097, lengths[-1], 10**10]
    assert sort_rows(truncated_totals(histogram_df, limits)) == sort_rows(
        expected_truncation_stats(lengths, limit) for limit in limits
    )


def test_quantiles_are_exact(corpus):
    histogram_df, lengths = corpus
    quantiles = [Fraction(percent, 100) for percent in range(101)]
    expected = [
        (float(quantile), lengths[max(math.ceil(quantile * len(lengths)), 1) - 1])
        for quantile in quantiles
    ]
    assert sort_rows(
        length_quantiles(histogram_df, list(map(float, quantiles)))
    ) == sort_rows(expected)


def test_empty_table(spark):
    histogram_df = length_histogram(table(spark, []))
    assert histogram_df.isEmpty() and truncated_totals(histogram_df, [8]).isEmpty()


def test_job_reports_each_quantile_once(spark, data_dir):
    rows = (
        token_length_histogram(spark, f"{data_dir}/sf0.001")
        .orderBy("n_tokens")
        .collect()
    )
    assert (
        tuple(quantile for row in rows for quantile in row.quantiles)
        == REPORTED_QUANTILES
    )
