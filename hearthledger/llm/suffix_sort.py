"""Deep-shallow sorting (Manzini and Ferragina 2004) of one partition of a sparse suffix array.

Most suffixes differ early, so multikey quicksort separates them quickly. Those that still match at the
shallow depth limit are repeats, which quicksort would compare many times. They are sorted with a blind trie
instead, which needs only one full comparison per suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SHALLOW_BYTES = 24

_KEY_BYTES = 8


class Occurrence(NamedTuple):
    """The text around one anchor, which starts at byte offset ``lead`` in ``context`` and is ``width`` bytes long."""

    context: bytes
    lead: int
    width: int


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length in bytes of the longest common prefix (LCP) of two equal-length strings."""
    if one == other:
        return len(one)
    return (
        len(one) - ((int.from_bytes(one) ^ int.from_bytes(other)).bit_length() + 7) // 8
    )


def deep_shallow_order(
    strings: Sequence[bytes], shallow_bytes: int = SHALLOW_BYTES
) -> list[int]:
    """Return the indices that sort the equal-length ``strings`` in ascending byte order."""
    order = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) < 2:
            order += indices
        elif depth >= shallow_bytes:
            order += _blind_trie_order(strings, indices)
        else:
            keys = [strings[index][depth : depth + _KEY_BYTES] for index in indices]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            lower, equal, higher = [], [], []
            for index, key in zip(indices, keys):
                (equal if key == pivot else lower if key < pivot else higher).append(
                    index
                )
            stack += [(higher, depth), (equal, depth + _KEY_BYTES), (lower, depth)]
    return order


def _blind_trie_order(strings: Sequence[bytes], indices: list[int]) -> list[int]:
    """Sort ``indices`` using a blind trie, which stores only branching positions and skips the bytes between them.

    An internal node is a tuple of its depth and its children keyed by byte. A leaf lists the indices of equal strings.
    """
    root = {None: [indices[0]]}
    for index in indices[1:]:
        string, node = strings[index], root[None]
        while type(node) is tuple:
            depth, children = node
            node = children.get(string[depth]) or next(iter(children.values()))
        # A blind descent finds a string in the trie that has the longest common prefix with the new one.
        nearest = strings[node[0]]
        if nearest == string:
            node.append(index)
            continue
        lcp = common_prefix(string, nearest)
        siblings, edge = root, None
        while type(node := siblings[edge]) is tuple and node[0] < lcp:
            siblings, edge = node[1], string[node[0]]
        if type(node) is tuple and node[0] == lcp:
            node[1][string[lcp]] = [index]
        else:
            siblings[edge] = (lcp, {nearest[lcp]: node, string[lcp]: [index]})

    order, stack = [], [root[None]]
    while stack:
        node = stack.pop()
        if type(node) is tuple:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def _rank_with_lcp(buckets: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket and return every string's rank and, indexed by rank, its LCP with the preceding string."""
    order, lcp = [], []
    for strings in buckets:
        bucket_order, offset = deep_shallow_order(strings), len(order)
        sorted_strings = [strings[index] for index in bucket_order]
        order += [offset + index for index in bucket_order]
        lcp += [-1, *map(common_prefix, sorted_strings, sorted_strings[1:])]
    return np.argsort(order), np.array(lcp)


def find_repeated_ranges(
    buckets: Sequence[Sequence[Occurrence]],
    window: int,
    text_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of the range covered by each occurrence's repeated windows; stop is 0 if it has none.

    A bucket holds the occurrences of one anchor. Two windows starting ``shift`` bytes before the anchor are
    equal if their suffixes match to the end of the window and their reversed prefixes match for ``shift`` bytes.
    Each condition corresponds to a contiguous run in one of the two sort orders. All windows of an occurrence
    contain its anchor, so the repeated ones form a single range.

    :param text_ids: the id of each occurrence's source text. If given, only repeats across different texts
        count, and at least one of a text's identical windows is covered.
    """
    suffix_rank, suffix_lcp = _rank_with_lcp(
        [
            [text[lead + width :].ljust(window - width) for text, lead, width in bucket]
            for bucket in buckets
        ]
    )
    prefix_rank, prefix_lcp = _rank_with_lcp(
        [
            [text[:lead][::-1].ljust(window - width) for text, lead, width in bucket]
            for bucket in buckets
        ]
    )
    size, lead, width = np.array(
        [(len(text), *anchor) for bucket in buckets for text, *anchor in bucket]
    ).T
    min_shift = lead - (size - window)
    count = len(lead)
    shift_to_match = window - width - suffix_lcp

    start = np.zeros(count, np.int64)
    stop = np.zeros(count, np.int64)
    for shift in range(min_shift.min(), lead.max() + 1):
        candidates = np.flatnonzero((min_shift <= shift) & (shift <= lead))
        suffix_run = np.cumsum(shift_to_match > shift)[suffix_rank[candidates]]
        prefix_run = np.cumsum(prefix_lcp < shift)[prefix_rank[candidates]]
        window_keys, occurrence_ids = np.divmod(
            np.sort((suffix_run * (count + 1) + prefix_run) * count + candidates), count
        )
        duplicates = np.flatnonzero(window_keys[1:] == window_keys[:-1])
        if text_ids is not None:
            duplicates = duplicates[
                text_ids[occurrence_ids[duplicates]]
                != text_ids[occurrence_ids[duplicates + 1]]
            ]
        for repeated in (occurrence_ids[duplicates], occurrence_ids[duplicates + 1]):
            start[repeated] = offset = lead[repeated] - shift
            stop[repeated] = np.maximum(stop[repeated], offset + window)
    return start, stop
