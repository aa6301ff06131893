"""Exact substring deduplication: remove every long repeated byte string using a distributed suffix array.

Each window of the minimum length selects an anchor, its substring with the lowest hash (a minimizer), so
equal windows select the same anchor at the same offset. Adjacent windows usually share an anchor and form a
segment (``stretches`` in column and parameter names). The suffix array is sparse: it holds only the suffixes
at anchors, bucketed by anchor across tasks.

1. Count the anchor hashes and discard segments with a unique anchor, which cannot contain a repeat.
2. Extract the remaining segments and shuffle them to their buckets, splitting oversized buckets first.
3. Deep-shallow sort each task's buckets and derive the repeats from the longest common prefix (LCP) lengths.
4. Join the repeated ranges back to their documents.

Anchor hashes are used only for partitioning; windows are compared byte by byte. Identical texts and segments
are deduplicated by 128 bits of their SHA-256 and searched once, however many copies there are.

Word n-grams are found by the same search, with each word encoded as its 64-bit hash. All n-grams then become
windows of the same length, regardless of the length of their words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_digest

from hearthledger.functions.expressions import aliased_columns
from hearthledger.llm.suffix_sort import Occurrence, find_repeated_ranges
from hearthledger.llm.tasks import (
    TEXT_BYTES,
    TEXT_KEY,
    split_text_blocks,
    map_records,
    apply_row_udf,
    mix_hash,
)
from hearthledger.operators.joins import skew_safe_join
from hearthledger.sources.scratch import stage, staged_briefly

MIN_BYTES = 400
BUCKET_LIMIT = 50_000

_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_SEGMENTS_TYPE = "array<struct<bucket: bigint, start: bigint, lead: int, size: int>>"
_CONTEXT_SCHEMA = (
    "bucket bigint, text_key binary, start bigint, context binary, lead int, width int"
)
_CONTEXT_COLUMNS = ["bucket", "text_key", "start", "context", "lead", "width"]
_SHORT_WORD_BYTES = 4
_WORD_HASH_BYTES = 8
_WINDOWS_PER_BATCH = 32_768
_SEGMENTS_PER_BATCH = 8_192
_POSITION_MASK = np.uint64((1 << 24) - 1)

_Stager = Callable[[DataFrame], DataFrame]
_TextEncoder = Callable[[bytes], bytes]


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_limit: int = BUCKET_LIMIT,
    shared_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes for each row of ``docs``.

    A byte is removed if a substring of ``min_bytes`` covering it also occurs at another position in any
    document, including the same one. All occurrences are removed, and matches are found in the original input.
    Ranges are maximal and sorted, with ``stop`` exclusive. Null text is treated as empty, and duplicate rows
    count as repeats of each other. Ids are only passed through, so they may be null or duplicated. Long texts
    are not truncated, empty input produces empty output, and extra columns are ignored.

    :param bucket_limit: the maximum number of segments sorted together. It does not affect the result.
    :param shared_words: if set, add ``shares_passage``: whether a sequence of this many words also occurs
        in another row, regardless of its length in bytes. It does not affect what is removed.
    """
    keyed_docs = docs.select(
        "doc_id", *aliased_columns(data=TEXT_BYTES, text_key=TEXT_KEY)
    )
    repeats = find_repeated_spans(docs, min_bytes, bucket_limit)
    flags = {}
    if shared_words is not None:
        overlapping = find_overlapping_texts(docs, shared_words, bucket_limit).select(
            "text_key", *aliased_columns(shares="true")
        )
        repeats = repeats.join(overlapping, "text_key", "full")
        flags = {"shares_passage": "shares IS NOT NULL"}
    with_spans = skew_safe_join(keyed_docs, repeats, "text_key")
    removal_column = apply_row_udf(
        _remove_byte_spans,
        f"struct<removed: {_SPANS_TYPE}, kept: binary>",
        "data",
        "spans",
    )
    result = with_spans.select(
        "doc_id",
        *aliased_columns(n_bytes="bigint(length(data))", **flags),
        removal_column.alias("cut"),
    )
    return result.select("doc_id", "n_bytes", "cut.*", *flags)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, min_words: float = math.inf
) -> DataFrame:
    """Remove the ranges reported by ``remove_repeated_bytes`` from ``text``, leaving other columns unchanged.

    Partially removed multi-byte characters are dropped, as are documents with no text remaining. Texts
    without repeats, including null and empty ones, are unchanged.

    :param min_words: also remove ranges with at least this many words, even if shorter than ``min_bytes``. To
        find them, the search window assumes four bytes per word; ranges that meet neither threshold are kept.
    """
    window = min(min_bytes, _SHORT_WORD_BYTES * min_words)
    keyed_docs = docs.select(*aliased_columns(text_key=TEXT_KEY, row="struct(*)"))
    with_spans = skew_safe_join(
        keyed_docs, find_repeated_spans(docs, window), "text_key"
    )
    remove_spans = partial(_remove_text_spans, min_bytes=min_bytes, min_words=min_words)
    remaining_text = apply_row_udf(
        remove_spans, "string", "if(isnull(spans), NULL, binary(row.text))", "spans"
    )
    cleaned = with_spans.select("row", remaining_text.alias("rest")).filter(
        "rest IS DISTINCT FROM ''"
    )
    cleaned = cleaned.select("row", *aliased_columns(rest="coalesce(rest, row.text)"))
    return cleaned.select(
        cleaned["row"].withField("text", cleaned["rest"]).alias("row")
    ).select("row.*")


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return each ``text_key`` that has repeats, with the ``spans`` covering them. Spans may overlap."""
    if not 8 <= min_bytes <= 100_000 or not 1 <= bucket_limit <= 1_000_000:
        raise ValueError(
            "min_bytes must lie between 8 and 100,000, and bucket_limit between 1 and a million"
        )
    texts = _keyed_texts(docs, min_bytes)
    with _temporary_staging(docs.sparkSession) as stage_temp:
        spans = reduce(
            DataFrame.unionByName,
            _find_spans(texts, min_bytes, bucket_limit, stage_temp),
        )
        return stage(
            spans.groupBy("text_key").agg(
                *aliased_columns(spans="collect_list(struct(start, stop))")
            )
        )


def find_overlapping_texts(
    docs: DataFrame, words: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return the ``text_key`` of every text that shares a word n-gram of length ``words`` with another row.

    Words are delimited by any run of ASCII whitespace. Repeats within a single row are ignored.
    """
    if not 2 <= words <= 10_000 or not 1 <= bucket_limit <= 1_000_000:
        raise ValueError(
            "words must lie between 2 and 10,000, and bucket_limit between 1 and a million"
        )
    texts = _keyed_texts(docs, 2 * words - 1)
    with _temporary_staging(docs.sparkSession) as stage_temp:
        spans = _find_spans(
            texts,
            _WORD_HASH_BYTES * words,
            bucket_limit,
            stage_temp,
            _hash_words,
            across=True,
        )
        return stage(reduce(DataFrame.unionByName, spans).select("text_key").distinct())


def _keyed_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    return docs.filter(f"octet_length(text) >= {min_bytes}").select(
        *aliased_columns(text_key=TEXT_KEY, data=TEXT_BYTES)
    )


@contextmanager
def _temporary_staging(spark: SparkSession) -> Iterator[_Stager]:
    """Yield a function that stages DataFrames, which are cleaned up when the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(staged_briefly(df, spark))


def _hash_words(data: bytes) -> bytes:
    return b"".join(
        b"".join(map(xxh3_64_digest, block.split()))
        for block in split_text_blocks(data)
    )


def _find_spans(
    texts: DataFrame,
    window: int,
    bucket_limit: int,
    stage_temp: _Stager,
    spell: _TextEncoder = bytes,
    across: bool = False,
) -> list[DataFrame]:
    """Find the repeated spans in the texts after encoding them with ``spell``.

    With ``across``, the spans only identify texts that share a window with another row: each has at least one span.
    """
    segments_column = apply_row_udf(
        lambda data: _split_into_segments(spell(data), window), _SEGMENTS_TYPE, "data"
    ).alias("stretches")
    unique_texts = stage_temp(
        texts.select(
            "text_key", segments_column, *aliased_columns(n_bytes="length(data)")
        )
        .groupBy("text_key", "n_bytes")
        .agg(*aliased_columns(copies="count(*)", stretches="first(stretches)"))
    )
    segments = unique_texts.selectExpr("text_key", "inline(stretches)")
    full_text_spans = unique_texts.filter(
        "copies > 1 AND size(stretches) > 0"
    ).selectExpr("text_key", "0 AS start", "n_bytes AS stop")
    periodic_spans = segments.filter("bucket IS NULL").selectExpr(
        "text_key", "start", "start + size AS stop"
    )

    candidates = _filter_shared_buckets(
        segments.filter("bucket IS NOT NULL"), bucket_limit
    )
    by_text = candidates.groupBy("text_key").agg(
        *aliased_columns(
            wanted="collect_list(struct(bucket, start, lead, size, crowded))"
        )
    )
    candidate_texts = texts.dropDuplicates(["text_key"]).join(
        stage_temp(by_text), "text_key"
    )
    extract_contexts = partial(_extract_contexts, window=window, spell=spell)
    contexts = stage_temp(
        map_records(
            candidate_texts, extract_contexts, f"{_CONTEXT_SCHEMA}, crowded boolean"
        )
    )
    sortable, duplicate_spans = _split_crowded_buckets(
        contexts, window, bucket_limit, stage_temp, across
    )
    buckets = sortable.repartition("bucket").sortWithinPartitions("bucket")
    find_repeats = partial(_find_partition_repeats, window=window, across=across)
    matches = map_records(
        buckets, find_repeats, "text_key binary, start bigint, stop bigint"
    )
    return (
        [matches, full_text_spans, *duplicate_spans]
        if across
        else [matches, full_text_spans, periodic_spans, *duplicate_spans]
    )


def _anchor_width(window: int) -> int:
    """Choose a power-of-two anchor width, long enough to be selective and short enough to be shared by many windows."""
    return max(width for width in (8, 16, 32, 64) if width == 8 or 3 * width <= window)


def _select_anchors(block: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every candidate anchor in ``block`` and the position of each window's anchor."""
    width = _anchor_width(window)
    hashes = mix_hash(np.ndarray(len(block) - 7, "<u8", block, strides=(1,)))
    hashed_bytes = 8
    while hashed_bytes < width:
        hashes = mix_hash(
            hashes[:-hashed_bytes] * np.uint64(2 * hashed_bytes + 1)
            + hashes[hashed_bytes:]
        )
        hashed_bytes = 2 * hashed_bytes
    # Pack the position into the low bits so that ties on the minimum hash resolve to the leftmost anchor.
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    candidate_count, covered = window - width + 1, 1
    while covered < candidate_count:
        step = min(covered, candidate_count - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return hashes.view(np.int64), (minima & _POSITION_MASK).view(np.int64)


def _split_into_segments(
    data: bytes, window: int
) -> list[tuple[int | None, int, int, int]]:
    """Return the bucket, start, anchor offset and size of each segment of a text.

    A periodic run would produce one segment per period. Only the first is kept, and the whole run is
    emitted with a null bucket to mark it as a known repeat.
    """
    segments = []
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes, anchors = _select_anchors(
            data[offset : offset + _WINDOWS_PER_BATCH + window - 1], window
        )
        bounds = np.concatenate(
            [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]]
        )
        starts = bounds[:-1]
        segment_anchors = anchors[bounds[:-1]]
        columns = (
            hashes[segment_anchors],
            offset + starts,
            segment_anchors - starts,
            bounds[1:] - starts + window - 1,
        )
        for _, group in groupby(
            zip(*(column.tolist() for column in columns)), itemgetter(0, 3)
        ):
            first, *rest = group
            if rest:
                start = first[1]
                stop = rest[-1][1] + first[3]
                period = first[3] - window + 1
                if data[start : stop - period] == data[start + period : stop]:
                    rest = [(None, start, 0, stop - start)]
            segments += [first, *rest]
    return segments


def _filter_shared_buckets(stretches: DataFrame, bucket_limit: int) -> DataFrame:
    """Keep segments whose bucket has multiple members, flagging buckets above ``bucket_limit`` as ``crowded``."""
    sizes = (
        stretches.groupBy("bucket")
        .agg(*aliased_columns(members="count(*)"))
        .filter("members > 1")
    )
    return skew_safe_join(
        stretches,
        sizes.select("bucket", *aliased_columns(crowded=f"members > {bucket_limit}")),
        "bucket",
        "inner",
    )


def _extract_contexts(
    texts: Iterator[tuple], window: int, spell: _TextEncoder
) -> Iterator[tuple]:
    width = _anchor_width(window)
    for text_key, text, segments in texts:
        data = spell(text)
        for bucket, start, lead, size, is_oversized in map(dict.values, segments):
            yield bucket, text_key, start, data[
                start : start + size
            ], lead, width, is_oversized


def _split_crowded_buckets(
    contexts: DataFrame,
    window: int,
    bucket_limit: int,
    stage_temp: _Stager,
    across: bool,
) -> tuple[DataFrame, list[DataFrame]]:
    """Split oversized buckets, returning the segments in bounded buckets and the duplicate spans found while splitting.

    Identical segments are reported as full repeats and deduplicated to one representative. Each anchor is
    then extended by half of the remaining window, separating segments that differ there. An anchor spanning
    the whole window has only identical segments, so the iteration count is at most logarithmic in the window size.
    """
    sortable = [contexts.filter("NOT crowded")]
    duplicate_spans = []
    repeated_sql = "min(text_key) != max(text_key)" if across else "count(*) > 1"
    while not (oversized := contexts.filter("crowded")).isEmpty():
        oversized = oversized.select(
            "*", *aliased_columns(digest="unhex(left(sha2(context, 256), 32))")
        )
        representative_sql = f"min(struct({', '.join(_CONTEXT_COLUMNS)}))"
        unique_segments = stage_temp(
            oversized.groupBy("digest").agg(
                *aliased_columns(repeated=repeated_sql, one=representative_sql)
            )
        )
        spans = oversized.selectExpr(
            "digest", "text_key", "start", "start + length(context) AS stop"
        )
        duplicate_spans.append(
            skew_safe_join(
                spans, unique_segments.filter("repeated"), "digest", "left_semi"
            ).drop("digest")
        )
        contexts = stage_temp(
            _filter_shared_buckets(
                _extend_anchors(unique_segments.select("one.*"), window), bucket_limit
            )
        )
        sortable.append(contexts.filter("NOT crowded"))
    return (
        reduce(DataFrame.unionByName, sortable).select(*_CONTEXT_COLUMNS),
        duplicate_spans,
    )


def _extend_anchors(stretches: DataFrame, window: int) -> DataFrame:
    """Split each segment in two, extending the anchor left for windows that have room and right for the rest."""
    extendable = stretches.filter(f"width < {window}").select(
        "*", *aliased_columns(half=f"int(({window} - width + 1) DIV 2)")
    )
    extendable = extendable.select(
        "*", *aliased_columns(leftward="greatest(lead - half + 1, 0)")
    )
    parts = extendable.selectExpr(
        "bucket",
        "text_key",
        f"""stack(2,
            start, substring(context, 1, leftward + {window - 1}), lead - half, width + half,
            start + leftward, substring(context, leftward + 1), lead - leftward, {window + 1} - half
        ) AS (start, context, lead, width)""",
    ).filter(f"length(context) >= {window}")
    return parts.select(
        *aliased_columns(
            bucket="xxhash64(bucket, substring(context, lead + 1, width))"
        ),
        *_CONTEXT_COLUMNS[1:],
    )


def _find_partition_repeats(
    stretches: Iterator[tuple], window: int, across: bool
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the repeated ranges in a partition sorted by bucket, processing a few thousand segments per batch."""

    def find_batch_repeats(
        buckets: list[list[tuple]],
    ) -> Iterator[tuple[bytes, int, int]]:
        members = [member for bucket in buckets for member in bucket]
        text_ids = (
            np.unique([member[0] for member in members], return_inverse=True)[1]
            if across
            else None
        )
        starts, stops = find_repeated_ranges(
            [[member[2] for member in bucket] for bucket in buckets], window, text_ids
        )
        for (text_key, offset, _), start, stop in zip(
            members, starts.tolist(), stops.tolist()
        ):
            if stop:
                yield text_key, offset + start, offset + stop

    batch, segment_count = [], 0
    for _, rows in groupby(stretches, itemgetter(0)):
        by_anchor = defaultdict(list)
        for _, text_key, start, context, lead, width in rows:
            by_anchor[context[lead : lead + width]].append(
                (text_key, start, Occurrence(context, lead, width))
            )
            segment_count += 1
        batch += by_anchor.values()
        if segment_count >= _SEGMENTS_PER_BATCH:
            yield from find_batch_repeats(batch)
            batch, segment_count = [], 0
    if batch:
        yield from find_batch_repeats(batch)


def _merge_spans(spans: list[dict[str, int]] | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _slice_outside_spans(data: bytes, removed: list[tuple[int, int]]) -> list[bytes]:
    bounds = [0, *(bound for span in removed for bound in span), len(data)]
    return [data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]


def _remove_byte_spans(
    data: bytes, spans: list[dict[str, int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    removed = _merge_spans(spans)
    return removed, b"".join(_slice_outside_spans(data, removed))


def _remove_text_spans(
    data: bytes | None,
    spans: list[dict[str, int]] | None,
    min_bytes: int,
    min_words: float,
) -> str | None:
    """Return the text without the merged spans that meet either threshold, or ``None`` if nothing is removed."""
    removed = [
        (start, stop)
        for start, stop in _merge_spans(spans)
        if stop - start >= min_bytes or len(data[start:stop].split()) >= min_words
    ]
    return (
        "".join(
            chunk.decode(errors="ignore")
            for chunk in _slice_outside_spans(data, removed)
        )
        if removed
        else None
    )
