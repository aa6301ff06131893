"""Detect benchmark contamination by fuzzy matching items against documents on word-level edit distance.

An item that allows k edits is split into k + 1 pieces, so any match contains at least one piece unchanged.
An Aho-Corasick automaton finds all exact piece matches in a document, and Myers' bit-parallel algorithm
computes the exact edit distance around each one, so there are no false negatives or false positives.

Matching ignores case, punctuation and whitespace; each Chinese or Japanese character counts as one word.
The benchmark is sent to the executors in bounded blocks, so documents are searched without a shuffle.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import ahocorasick
from pyspark.sql import DataFrame

from hearthledger.functions.expressions import aliased_columns
from hearthledger.llm.tasks import TEXT_BYTES, TEXT_KEY, split_text_blocks, map_records
from hearthledger.operators.joins import skew_safe_join
from hearthledger.sources.scratch import stage

WORDS_PER_EDIT = 5
MIN_ITEM_WORDS = 4
BLOCK_BYTES = 4_000_000

# Kana and Han, which are written without spaces.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(f"[^\\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_ROW_KEY = ["doc_id", "text_key"]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    words_per_edit: int = WORDS_PER_EDIT,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per distinct document (``doc_id``, ``text_key``) and matching ``item_id``.

    ``edits`` is the minimum word-level edit distance, and ``end_word`` is the exclusive word offset where
    the first best match ends. Null and empty texts never match. Null ids are treated like any other id,
    and items that share an id are treated as variants of one item. Long texts and items are searched
    in full, the result is empty if either input is empty, and extra columns are ignored.

    :param words_per_edit: one edit is allowed for every this many words in an item.
    :param min_item_words: shorter items, including null and empty ones, are skipped as too weak to show a leak.
    :param block_bytes: approximate size of the benchmark block searched in each pass over the documents.
    """
    if words_per_edit < 2 or min_item_words < 1:
        raise ValueError(
            "words_per_edit must be at least 2 and min_item_words at least 1"
        )
    items = benchmark.select("item_id", *aliased_columns(text=TEXT_BYTES)).distinct()
    block_count = math.ceil(
        (items.selectExpr("sum(length(text) + 8)").first()[0] or 1) / block_bytes
    )
    texts = docs.select("doc_id", *aliased_columns(text_key=TEXT_KEY, data=TEXT_BYTES))
    doc_type = dict(docs.dtypes)["doc_id"]
    item_type = dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {doc_type}, text_key binary, item_id {item_type}, edits int, end_word bigint"

    def search_block(block: int) -> DataFrame:
        """Search for one benchmark block and stage the matches, so only one block is in memory at a time."""
        rows = items.filter(
            f"pmod(xxhash64(item_id, text), {block_count}) = {block}"
        ).collect()
        tokenized_items = [
            (row.item_id, tokenize_words(bytes(row.text))) for row in rows
        ]
        eligible_items = [
            (item_id, words)
            for item_id, words in tokenized_items
            if len(words) >= min_item_words
        ]
        return stage(
            map_records(
                texts,
                partial(_search, items=eligible_items, words_per_edit=words_per_edit),
                schema,
            )
        )

    matches = reduce(DataFrame.unionByName, map(search_block, range(block_count)))
    best_matches = matches.groupBy(*_ROW_KEY, "item_id").agg(
        *aliased_columns(best="min(struct(edits, end_word))")
    )
    return best_matches.select(*_ROW_KEY, "item_id", "best.*")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``leaks`` (sorted by item) for each row of ``docs``.

    See ``find_leaks`` for edge cases and ``options``. Extra columns are ignored.
    """
    leaks = find_leaks(docs, benchmark, **options).groupBy(*_ROW_KEY)
    leaks_by_doc = leaks.agg(
        *aliased_columns(
            leaks="sort_array(collect_list(struct(item_id, edits, end_word)))"
        )
    )
    flagged = skew_safe_join(
        docs.select("doc_id", *aliased_columns(text_key=TEXT_KEY)),
        leaks_by_doc,
        _ROW_KEY,
    )
    flagged = flagged.select(
        "doc_id", *aliased_columns(leaks="coalesce(leaks, array())")
    )
    return flagged.select(
        "doc_id",
        *aliased_columns(contaminated="size(leaks) > 0", n_items="size(leaks)"),
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, with all columns unchanged."""
    # Staging gives Spark the size of the contaminated keys, so it can broadcast them if there are few.
    contaminated_keys = stage(
        find_leaks(docs, benchmark, **options).select(*_ROW_KEY).distinct()
    )
    keyed_docs = docs.select(
        "doc_id", *aliased_columns(text_key=TEXT_KEY, row="struct(*)")
    )
    return skew_safe_join(keyed_docs, contaminated_keys, _ROW_KEY, "left_anti").select(
        "row.*"
    )


def tokenize_words(text: bytes) -> list[str]:
    return _WORD_PATTERN.findall(
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    )


def find_best_match(item: Sequence[str], words: Sequence[str]) -> tuple[int, int]:
    """Return the minimum edit distance from ``item`` to any span of ``words``, and where the first such span ends.

    Bit vectors with one bit per item word hold the positive and negative deltas down a column of the
    edit distance matrix (Myers 1999). Python integers have arbitrary precision, so items can be any length.
    """
    word_masks: dict[str, int] = defaultdict(int)
    for index, word in enumerate(item):
        word_masks[word] |= 1 << index
    column_mask = (1 << len(item)) - 1
    last_row_bit = 1 << (len(item) - 1)
    vertical_pos = column_mask
    vertical_neg = 0
    distance = len(item)
    best = (distance, 0)
    for end, word in enumerate(words, start=1):
        match_mask = word_masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_bit) - bool(
            horizontal_neg & last_row_bit
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & column_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & column_mask
        best = min(best, (distance, end))
    return best


def _build_piece_automaton(
    items: Sequence[list[str]], words_per_edit: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each piece to its occurrences, as (item index, end word offset) pairs."""
    occurrences_by_piece = defaultdict(list)
    for item_index, words in enumerate(items):
        n_pieces = len(words) // words_per_edit + 1
        for piece in range(n_pieces):
            start = piece * len(words) // n_pieces
            stop = (piece + 1) * len(words) // n_pieces
            occurrences_by_piece[f" {' '.join(words[start:stop])} "].append(
                (item_index, stop)
            )
    automaton = ahocorasick.Automaton()
    for piece, occurrences in occurrences_by_piece.items():
        automaton.add_word(piece, occurrences)
    automaton.make_automaton()
    return automaton


def _search(
    texts: Iterator[tuple],
    items: Sequence[tuple[object, list[str]]],
    words_per_edit: int,
) -> Iterator[tuple]:
    if not items:
        return
    automaton = _build_piece_automaton([words for _, words in items], words_per_edit)
    max_match_words = 2 * max(len(words) for _, words in items)
    for doc_id, text_key, text in texts:
        words, word_offset = [], 0
        for block in split_text_blocks(text):
            n_dropped = max(len(words) - max_match_words, 0)
            words, word_offset = (
                words[n_dropped:] + tokenize_words(block),
                word_offset + n_dropped,
            )
            for item_index, starts in _find_candidate_starts(automaton, words).items():
                item_id, item = items[item_index]
                max_edits = len(item) // words_per_edit
                edits, end = min(
                    _verify_candidates(item, words, sorted(starts), max_edits)
                )
                if edits <= max_edits:
                    yield doc_id, text_key, item_id, edits, word_offset + end


def _find_candidate_starts(
    automaton: ahocorasick.Automaton, words: list[str]
) -> dict[int, set[int]]:
    """Return candidate start offsets, assuming no edits, for each item that has a piece in ``words``."""
    text = f" {' '.join(words)} "
    starts = defaultdict(set)
    char_offset = 0
    word_count = 0
    for match_end, occurrences in automaton.iter(text):
        word_count += text.count(" ", char_offset, match_end)
        char_offset = match_end
        for item_index, piece_end in occurrences:
            starts[item_index].add(word_count - piece_end)
    return starts


def _verify_candidates(
    item: list[str], words: list[str], starts: list[int], max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield the best match in each window around ``starts``. Overlapping windows are merged and scanned once."""
    first_start = starts[0]
    for start, next_start in zip(starts, [*starts[1:], math.inf]):
        if next_start - max_edits > start + len(item) + max_edits:
            window_start = max(first_start - max_edits, 0)
            edits, end = find_best_match(
                item, words[window_start : start + len(item) + max_edits]
            )
            yield edits, window_start + end
            first_start = next_start
