"""Cross-entropy difference (Moore and Lewis 2010): a document's similarity to a target relative to the corpus.

The target and background models are directly comparable: both are bigram models with a Dirichlet prior
on their unigrams, the prior is proportional to each model's size, and they share a vocabulary of words
that recur in the target. All other words map to one unknown token. Scoring is leave-one-out: a
document's own counts are excluded, since the models would otherwise memorise its rare bigrams.

The vocabulary and models have no size limit and are never broadcast or collected. The corpus is
tokenised once into chunks. A chunk sends each distinct n-gram and its count to the shard that owns it
and receives the corpus totals in response, so a frequent n-gram costs only one entry per chunk.
N-grams are identified by 64-bit hashes and shuffled as one list per sender and shard. When there are
so many shards that those lists would be nearly empty, intermediate relays merge lists from many chunks.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from hearthledger.functions.expressions import aliased_columns
from hearthledger.llm.packing import pack, unpack
from hearthledger.llm.tasks import (
    TEXT_BYTES,
    split_text_blocks,
    iter_records,
    mix_hash,
    use_small_batches,
)
from hearthledger.sources.scratch import stage, staged_briefly

TOKENS_PER_CHUNK = 750_000
FAN_OUT = 32_768

# Match alphanumeric runs or single symbols. An empty token marks the end of each document.
_TOKEN_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+|\S")
_END_TOKEN = b""
_UNKNOWN_TOKEN_HASH = np.uint64(1)
_REQUEST_SCHEMA = "shard bigint, chunk bigint, in_target boolean, ngrams array<bigint>, counts array<float>"
_RESPONSE_SCHEMA = (
    "shard bigint, chunk bigint, target array<float>, background array<float>"
)
_LOSS_SCHEMA = "n_tokens bigint, target_loss double, background_loss double"


def cross_entropy_difference(
    docs: DataFrame,
    in_target: str,
    min_count: int = 2,
    prior: float = 500.0,
    tokens_per_chunk: int = TOKENS_PER_CHUNK,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score every row of ``docs`` against the rows matching the SQL predicate ``in_target``.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, the ``target_loss`` and ``background_loss`` in bits
    per token, and their difference, ``score``. Lower scores are more similar to the target. To use
    external texts as the target, add them to ``docs``.

    The end-of-text marker counts as a token, so null and empty texts have one token and a finite score.
    Duplicate rows are each counted and scored, and IDs are only passed through. If the target is empty,
    all words are unknown. Long texts are not truncated, empty input produces an empty result, and extra
    columns are ignored.

    :param min_count: minimum frequency in the target for a word to be in the vocabulary.
    :param prior: strength of the unigram prior, as a pseudo-count of the preceding word in the target.
    :param fan_out: maximum number of shards that a chunk or relay writes to. Affects cost, not the counts.
    """
    if min_count < 1 or prior <= 0 or tokens_per_chunk < 1 or fan_out < 2:
        raise ValueError(
            "min_count, prior and tokens_per_chunk must be positive, and fan_out at least 2"
        )
    use_small_batches(docs.sparkSession)
    id_type = dict(docs.dtypes)["doc_id"]
    texts = docs.select(
        "doc_id",
        *aliased_columns(in_target=f"coalesce({in_target}, false)", data=TEXT_BYTES),
    )
    tokenised = texts.mapInArrow(
        partial(_tokenise, tokens_per_chunk=tokens_per_chunk),
        f"doc_ids array<{id_type}>, in_target boolean, size bigint, lengths binary, words binary, tokens binary",
    )
    chunks_with_ids = tokenised.select(
        "*", *aliased_columns(chunk="monotonically_increasing_id()")
    )
    with staged_briefly(chunks_with_ids, docs.sparkSession) as chunks:
        sizes = tuple(
            size or 0
            for size in chunks.selectExpr(
                "sum(if(in_target, size, 0))", "sum(size)"
            ).first()
        )
        num_shards = max(
            math.ceil(sizes[1] / tokens_per_chunk),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        route = shards_per_hop(num_shards, fan_out)
        totals_schema = f"{', '.join(map(' '.join, chunks.dtypes))}, totals binary, unknown bigint, kinds double"
        attach_totals = partial(_attach_word_totals, min_count=min_count)
        with_totals = _with_corpus_totals(
            chunks, _count_words, route, attach_totals, totals_schema
        )

    *unknown_counts, num_known = with_totals.selectExpr(
        "sum(int(in_target) * unknown)", "sum(unknown)", "sum(kinds)"
    ).first()
    models = _ModelStats(
        sizes, tuple(unknown_counts), vocabulary=round(num_known or 0) + 1
    )
    loss_fn = partial(_compute_losses, min_count=min_count, prior=prior, models=models)
    schema = f"doc_id {id_type}, in_target boolean, {_LOSS_SCHEMA}"
    scored = _with_corpus_totals(
        with_totals,
        partial(_count_bigrams, min_count=min_count),
        route,
        loss_fn,
        schema,
    )
    return scored.select("*", *aliased_columns(score="target_loss - background_loss"))


def shards_per_hop(min_shards: int, fan_out: int) -> list[int]:
    """Return each hop's shard count, reaching ``min_shards`` in the fewest hops with a constant branching factor."""
    num_hops = next(
        num_hops for num_hops in count(1) if fan_out**num_hops >= min_shards
    )
    factor = next(factor for factor in count(1) if factor**num_hops >= min_shards)
    return [factor**hop for hop in range(1, num_hops + 1)]


class _ModelStats(NamedTuple):
    """Total and unknown token counts as (target, background) pairs, and the shared vocabulary size."""

    sizes: tuple[int, int]
    unknown: tuple[int, int]
    vocabulary: int


class _ChunkWriter:
    """Buffer for documents with the same ``in_target`` value, encoded as IDs in a chunk-local vocabulary."""

    def __init__(self):
        self._numbers = defaultdict(count().__next__)
        self._doc_ids, self._texts, self.size = [], [], 0

    def add(self, doc_id: object, text: bytes) -> None:
        encode = self._numbers.__getitem__
        blocks = [
            np.fromiter(map(encode, _TOKEN_PATTERN.findall(block.lower())), np.int32)
            for block in split_text_blocks(text)
        ]
        self._texts.append(np.concatenate([*blocks, np.int32([encode(_END_TOKEN)])]))
        self._doc_ids.append(doc_id)
        self.size += len(self._texts[-1])

    def row(self, in_target: bool, id_type: pa.DataType) -> pa.RecordBatch:
        arrays = {
            "lengths": np.fromiter(map(len, self._texts), np.int64),
            "words": np.fromiter(map(xxh3_64_intdigest, self._numbers), np.uint64),
            "tokens": np.concatenate(self._texts),
        }
        doc_ids = pa.array([self._doc_ids], pa.list_(id_type))
        metadata_cols = {
            "doc_ids": doc_ids,
            "in_target": [in_target],
            "size": [self.size],
        }
        return pa.record_batch(
            {
                **metadata_cols,
                **{name: [pack(values)] for name, values in arrays.items()},
            }
        )


def _tokenise(
    batches: Iterator[pa.RecordBatch], tokens_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    writers = defaultdict(_ChunkWriter)
    for batch in batches:
        id_type = batch["doc_id"].type
        for doc_id, in_target, text in iter_records([batch]):
            writers[in_target].add(doc_id, text)
            if writers[in_target].size >= tokens_per_chunk:
                yield writers.pop(in_target).row(in_target, id_type)
    for in_target, writer in writers.items():
        yield writer.row(in_target, id_type)


def _unpack_column(chunk: pa.Table, name: str) -> np.ndarray:
    return unpack(chunk[name][0].as_py())


def _count_words(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_column(chunk, "words"), np.bincount(_unpack_column(chunk, "tokens"))


def _attach_word_totals(
    chunk: pa.Table, totals_of: Callable, min_count: int
) -> pa.Table:
    words, counts = _count_words(chunk)
    totals = totals_of(words).astype(np.int64)
    totals[:, totals[0] < min_count] = 0
    in_vocab = totals[0] > 0
    # Each word's share of occurrences sums to 1 across chunks, so the overall sum is the number of known words.
    vocab_share = (counts[in_vocab] / totals[1, in_vocab]).sum()
    new_cols = {
        "totals": [pack(totals.ravel())],
        "unknown": [counts[~in_vocab].sum()],
        "kinds": [vocab_share],
    }
    return pa.table({**dict(zip(chunk.column_names, chunk.columns)), **new_cols})


def _hash_bigrams(chunk: pa.Table, min_count: int) -> np.ndarray:
    """Hash each token with its predecessor. The previous document's end token serves as the start token."""
    in_vocab = _unpack_column(chunk, "totals").reshape(2, -1)[0] >= min_count
    hashes = np.where(
        in_vocab, _unpack_column(chunk, "words").view(np.uint64), _UNKNOWN_TOKEN_HASH
    )[_unpack_column(chunk, "tokens")]
    return (mix_hash(np.roll(hashes, 1)) + hashes).view(np.int64)


def _count_bigrams(chunk: pa.Table, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_hash_bigrams(chunk, min_count), return_counts=True)


def _count_within_document(doc_idx: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(
        doc_idx << 32 | ngram_ids, return_inverse=True, return_counts=True
    )
    return counts.astype(np.int32)[inverse]


def _compute_losses(
    chunk: pa.Table,
    totals_of: Callable,
    min_count: int,
    prior: float,
    models: _ModelStats,
) -> pa.Table:
    """Compute the mean leave-one-out loss of each document in a chunk under both models."""
    lengths = _unpack_column(chunk, "lengths")
    in_target = chunk["in_target"][0].as_py()
    doc_idx = np.repeat(np.arange(len(lengths)), lengths)
    distinct_bigrams, bigram_ids = np.unique(
        _hash_bigrams(chunk, min_count), return_inverse=True
    )
    bigram_totals = totals_of(distinct_bigrams)
    word_totals = np.column_stack(
        [_unpack_column(chunk, "totals").reshape(2, -1), models.unknown]
    )
    word_ids = _unpack_column(chunk, "tokens")
    word_ids[word_totals[0, word_ids] < min_count] = word_totals.shape[1] - 1
    doc_bigram_counts = _count_within_document(doc_idx, bigram_ids)
    doc_word_counts = _count_within_document(doc_idx, word_ids)

    target_size = np.maximum(models.sizes[0] - in_target * lengths, 1)
    losses = {}
    for model_idx, (name, in_model) in enumerate(
        {"target_loss": int(in_target), "background_loss": 1}.items()
    ):
        size = models.sizes[model_idx] - in_model * lengths
        scale = np.repeat(np.maximum(size, 1) / target_size, lengths)
        word_counts = np.maximum(
            word_totals[model_idx, word_ids] - in_model * doc_word_counts, 0
        )
        unigram_prob = (word_counts + scale) / (
            np.repeat(size, lengths) + scale * models.vocabulary
        )
        bigram_counts = np.maximum(
            bigram_totals[model_idx, bigram_ids] - in_model * doc_bigram_counts, 0
        )
        bigram_prob = (bigram_counts + scale * prior * unigram_prob) / (
            np.roll(word_counts, 1) + scale * prior
        )
        losses[name] = np.bincount(doc_idx, -np.log2(bigram_prob)) / lengths
    metadata_cols = {
        "doc_id": chunk["doc_ids"][0].values,
        "in_target": np.full(len(lengths), in_target),
        "n_tokens": lengths,
    }
    return pa.table({**metadata_cols, **losses})


def _with_corpus_totals(
    chunks: DataFrame,
    count_fn: Callable,
    route: list[int],
    result_fn: Callable,
    schema: str,
    stage_fn: Callable = stage,
) -> DataFrame:
    """Sum the n-gram counts from ``count_fn`` across chunks, then apply ``result_fn`` and stage with ``stage_fn``.

    ``result_fn`` receives a chunk and a function mapping those same n-grams to their target and background totals.
    ``route`` holds the number of shards at each remaining hop.
    """
    num_shards, *next_hops = route

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            pa.table(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ):
            ngrams, counts = count_fn(chunk)
            order, shard_ids = _sort_by_shard(ngrams, num_shards)
            starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            offsets, sender = np.append(starts, len(order)), chunk.select(
                ["chunk", "in_target"]
            ).take(0 * starts)
            list_cols = [
                pa.ListArray.from_arrays(offsets, values[order])
                for values in (ngrams, counts.astype(np.float32))
            ]
            names = ["shard", "chunk", "in_target", "ngrams", "counts"]
            yield from pa.table(
                [shard_ids[starts], *sender.columns, *list_cols], names
            ).to_batches()

    def apply_responses(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_totals(ngrams: np.ndarray) -> np.ndarray:
            sorted_responses = responses.sort_by("shard")
            totals = np.empty((2, len(ngrams)))
            totals[:, _sort_by_shard(ngrams, num_shards)[0]] = [
                sorted_responses[model].combine_chunks().flatten().to_numpy()
                for model in ("target", "background")
            ]
            return totals

        return result_fn(chunk, lookup_totals)

    requests = chunks.mapInArrow(build_requests, _REQUEST_SCHEMA)
    staged_responses = (
        _serve_via_relays(requests, next_hops, next_hops[-1] // num_shards)
        if next_hops
        else _serve_requests(requests)
    )
    with staged_responses as responses:
        return stage_fn(
            chunks.groupBy("chunk")
            .cogroup(responses.groupBy("chunk"))
            .applyInArrow(apply_responses, schema)
        )


def _serve_requests(questions: DataFrame) -> AbstractContextManager[DataFrame]:
    """Serve requests in two passes (aggregate, then respond), so each shard holds only its totals in memory."""
    passes = questions.repartition("shard").selectExpr(
        "*", "explode(array(2 * shard, 2 * shard + 1)) AS reading"
    )
    return staged_briefly(
        passes.sortWithinPartitions("reading").mapInArrow(
            _serve_partition, _RESPONSE_SCHEMA
        ),
        questions.sparkSession,
    )


@contextmanager
def _serve_via_relays(
    questions: DataFrame, route: list[int], relays_per_shard: int
) -> Iterator[DataFrame]:
    """Group each shard's requests into roughly chunk-sized relays and forward them to the next hop as chunks."""
    spark = questions.sparkSession
    buckets = questions.groupBy(
        "shard",
        "in_target",
        *aliased_columns(lot=f"pmod(xxhash64(chunk), {relays_per_shard})"),
    )
    grouped_requests = buckets.agg(
        *aliased_columns(
            questions=f"collect_list(struct({', '.join(questions.columns)}))"
        )
    )
    relays_with_ids = grouped_requests.select(
        "in_target",
        "questions",
        *aliased_columns(chunk="monotonically_increasing_id()"),
    )
    with ExitStack() as stack:

        def stage_until_exit(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged_briefly(df, spark))

        with staged_briefly(relays_with_ids, spark) as relays:
            responses = _with_corpus_totals(
                relays,
                _sum_relay_counts,
                route,
                _build_relay_responses,
                _RESPONSE_SCHEMA,
                stage_until_exit,
            )
        yield responses


def _get_relay_requests(relay: pa.Table) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(relay["questions"][0].values)


def _sum_relay_counts(relay: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ngrams, _, counts = _sum_ngram_counts([_get_relay_requests(relay)])
    return ngrams, counts


def _build_relay_responses(relay: pa.Table, totals_of: Callable) -> pa.Table:
    ngrams, _ = _sum_relay_counts(relay)
    return pa.table(
        _build_responses(_get_relay_requests(relay), ngrams, totals_of(ngrams))
    )


def _sort_by_shard(
    ngrams: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``ngrams`` by shard, and the sorted shard IDs."""
    shard_ids = (ngrams.view(np.uint64) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order].astype(np.int64)


def _split_by_pass(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        pass_ids = batch["reading"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(pass_ids, prepend=-1)), len(batch)]
        ):
            yield pass_ids[start], batch[start:stop]


def _serve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pass_id, group in groupby(_split_by_pass(batches), itemgetter(0)):
        requests = map(itemgetter(1), group)
        if pass_id % 2 == 0:
            ngrams, *totals = _sum_ngram_counts(requests)
        else:
            yield from (_build_responses(batch, ngrams, totals) for batch in requests)


def _build_responses(
    questions: pa.RecordBatch, ngrams: np.ndarray, totals: Iterable[np.ndarray]
) -> pa.RecordBatch:
    """Look up the target and background ``totals`` for each request. ``ngrams`` must be sorted."""
    requested_ngrams = questions["ngrams"]
    indices = np.searchsorted(ngrams, requested_ngrams.flatten().to_numpy())
    offsets = requested_ngrams.offsets.to_numpy() - requested_ngrams.offsets[0].as_py()
    list_cols = [
        pa.ListArray.from_arrays(offsets, model_totals[indices].astype(np.float32))
        for model_totals in totals
    ]
    return pa.record_batch(
        [questions["shard"], questions["chunk"], *list_cols],
        ["shard", "chunk", "target", "background"],
    )


def _sum_ngram_counts(
    questions: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one shard's sorted n-grams with their total counts in the target and in the whole corpus."""
    ngrams = np.empty(0, np.int64)
    target = np.empty(0)
    background = np.empty(0)
    for batch in questions:
        counts = batch["counts"].flatten().to_numpy()
        in_target = np.repeat(
            batch["in_target"].to_numpy(zero_copy_only=False),
            batch["counts"].value_lengths(),
        )
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, batch["ngrams"].flatten()]), return_inverse=True
        )
        target = np.bincount(inverse, np.concatenate([target, counts * in_target]))
        background = np.bincount(inverse, np.concatenate([background, counts]))
    return ngrams, target, background
