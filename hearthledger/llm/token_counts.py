"""Exact token statistics computed from a histogram of document lengths in tokens.

The corpus is scanned once, and only lengths are shuffled, pre-aggregated per task. A corpus of N tokens
has at most sqrt(2 N) + 1 distinct lengths, and all statistics are derived from those rows alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import literal, aliased_columns
from hearthledger.llm.bpe import count_tokens
from hearthledger.operators.running import add_running_totals
from hearthledger.sources.scratch import stage

_LENGTHS_PER_BLOCK = 4_096


def length_histogram(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its ``n_docs`` and reverse cumulative sums.

    ``docs_from_here`` and ``tokens_from_here`` cover documents of at least this length, while ``total_docs``
    and ``total_tokens`` cover the whole corpus. With this length as the context limit, ``docs_truncated``
    documents are truncated and ``tokens_kept`` tokens remain. ``next_length`` is null for the longest length.

    Null and empty texts have length zero, and duplicate rows are each counted. Only ``text`` is read,
    and it is tokenised in full. Empty input produces an empty histogram.
    """
    lengths = count_tokens(docs.select("text"), tokenizer_file)
    counts = stage(lengths.groupBy("n_tokens").agg(*aliased_columns(n_docs="count(*)")))
    cumulative = add_running_totals(
        counts,
        keys=[],
        order=["-n_tokens"],
        block=f"-(n_tokens DIV {_LENGTHS_PER_BLOCK})",
        sums={"docs_from_here": "n_docs", "tokens_from_here": "n_docs * n_tokens"},
        previous={"next_length": "n_tokens"},
        group_sums={"total_docs": "n_docs", "total_tokens": "n_docs * n_tokens"},
    )
    return cumulative.select(
        "*", *aliased_columns(**_truncation_expressions("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return ``docs_truncated``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit``; empty for an empty corpus."""
    if min(context_limits, default=-1) < 0:
        raise ValueError("give at least one context limit, and no negative one")
    limits_sql = ", ".join(
        f"{literal(limit)}L" for limit in sorted(set(context_limits))
    )
    # Match each limit to the longest length within it, or to the shortest length if all exceed it.
    condition = "(n_tokens <= cut OR docs_from_here = total_docs) AND (next_length IS NULL OR cut < next_length)"
    matched = histogram.selectExpr(
        "*",
        f"explode(filter(array({limits_sql}), cut -> {condition})) AS context_limit",
    )
    totals = matched.select(
        "context_limit",
        "total_tokens",
        *aliased_columns(**_truncation_expressions("context_limit")),
    )
    return totals.select(
        "*", *aliased_columns(tokens_lost="total_tokens - tokens_kept")
    ).drop("total_tokens")


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, per probability ``share``, the smallest ``n_tokens`` that this fraction of documents does not exceed."""
    return histogram.selectExpr(
        f"explode({matching_quantiles_sql(probabilities)}) AS share", "n_tokens"
    )


def matching_quantiles_sql(probabilities: Sequence[float]) -> str:
    """Build SQL for the array of ``probabilities`` whose quantile equals the current histogram row's length."""
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities
    ):
        raise ValueError("give at least one share, and only shares between 0 and 1")
    decimal_literals = ", ".join(
        literal(Decimal(str(probability))) for probability in sorted(set(probabilities))
    )
    shorter_docs = "total_docs - docs_from_here"
    condition = f"greatest(ceil(share * total_docs), 1) BETWEEN {shorter_docs} + 1 AND {shorter_docs} + n_docs"
    return f"CAST(filter(array({decimal_literals}), share -> {condition}) AS ARRAY<DOUBLE>)"


def _truncation_expressions(limit: str) -> dict[str, str]:
    docs_within_limit = f"if(n_tokens <= {limit}, n_docs, 0)"
    longer_docs = f"docs_from_here - {docs_within_limit}"
    longer_tokens = f"tokens_from_here - {docs_within_limit} * n_tokens"
    tokens_kept = f"total_tokens - ({longer_tokens}) + {limit} * ({longer_docs})"
    return {"docs_truncated": longer_docs, "tokens_kept": tokens_kept}
