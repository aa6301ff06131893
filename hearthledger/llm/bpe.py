"""Streaming byte-level BPE encoder and decoder, and the DataFrame transformations that apply them.

Appended text can only change earlier tokens through a chain of merges, where each merge has a higher rank
than the previous one and extends one token further back. The longest such chain determines the lookahead.
A token that ends at least that many bytes before the end of the input is final, so the encoder's buffer
stays bounded even inside an arbitrarily long word.

Encoding and decoding are narrow transformations: they need no shuffle, and failed tasks are safe to retry.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from dataclasses import dataclass
from functools import cache
from itertools import repeat
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from hearthledger.llm.tasks import TEXT_BYTES, apply_row_udf

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_SIZE = 2_048
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 48
_NO_MERGE = 1 << 30
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


def encode_texts(
    docs: DataFrame, tokenizer_file: str | None = None, packed: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    The ids match the tokenizers library: special tokens in the text are recognised, but none are added.
    The output is an array, or binary little-endian uint32 values if ``packed`` is set. Null and empty texts
    produce no tokens, and invalid UTF-8 is replaced with U+FFFD. All rows are kept, including duplicates.

    :param tokenizer_file: a byte-level BPE file in the tokenizers format; defaults to the one in ``TOKENIZER_DIR``.
    """
    encode = Encoder(load_vocabulary(tokenizer_file)).encode
    if packed:
        return docs.withColumn("token_ids", apply_row_udf(encode, "binary", TEXT_BYTES))
    token_ids = apply_row_udf(
        lambda text: np.frombuffer(encode(text), "<i4"), "array<int>", TEXT_BYTES
    )
    return docs.withColumn("token_ids", token_ids)


def encode_and_verify(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Like ``encode_texts``, but also add ``lossless``: whether the ids decode back to the original bytes.

    The round trip runs in a single Python worker, so the decoded text is never sent to the JVM.
    """
    vocabulary = load_vocabulary(tokenizer_file)
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def check_round_trip(text: bytes) -> tuple[np.ndarray, bool]:
        tokens = encoder.encode(text)
        return np.frombuffer(tokens, "<i4"), decoder.decode(tokens).encode() == text

    round_trip = apply_row_udf(
        check_round_trip, "struct<ids: array<int>, lossless: boolean>", TEXT_BYTES
    )
    encoded = docs.withColumn("token_ids", round_trip)
    return encoded.withColumns(
        {
            "token_ids": encoded["token_ids.ids"],
            "lossless": encoded["token_ids.lossless"],
        }
    )


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens ``encode_texts`` would produce, without sending the ids to the JVM."""
    encode = Encoder(load_vocabulary(tokenizer_file)).encode
    return docs.withColumn(
        "n_tokens",
        apply_row_udf(lambda text: len(encode(text)) // 4, "bigint", TEXT_BYTES),
    )


def decode_tokens(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode ``token_ids`` (array or packed) into ``decoded``, replacing any existing column of that name.

    Null input decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode = Decoder(load_vocabulary(tokenizer_file)).decode
    return df.withColumn("decoded", apply_row_udf(decode, "string", "token_ids"))


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables parsed from a tokenizer file. Their size is independent of the corpus."""

    token_bytes: dict[int, bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[str, int]
    lookahead: int
    basic_pattern: re.Pattern[str]
    full_pattern: re.Pattern[str]


def load_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    return _read_vocabulary(
        Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@cache
def _read_vocabulary(file: Path) -> Vocabulary:
    spec = json.loads(file.read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{file} is not a plain byte-level BPE")

    # The file format stores printable Latin-1 bytes as is and maps the rest to consecutive code points from U+0100.
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    unicode_to_byte = {0x100 + index: byte for index, byte in enumerate(non_printable)}

    def to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ids = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_ids
    }
    merges = [
        tuple(map(to_bytes, merge.split(" ") if isinstance(merge, str) else merge))
        for merge in model["merges"]
    ]
    all_tokens = [
        *ids.items(),
        *((token.encode(), token_id) for token, token_id in special_ids.items()),
    ]
    return Vocabulary(
        token_bytes={token_id: token for token, token_id in all_tokens},
        byte_ids=[ids[bytes([byte])] for byte in range(256)],
        ranks={
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        },
        merged_ids=[ids[left + right] for left, right in merges],
        special_ids=special_ids,
        lookahead=compute_lookahead_bytes(merges),
        # All letters and numbers are in the first four Unicode planes. BMP-only classes match much faster.
        basic_pattern=_build_pretokenizer_pattern(0x10000),
        full_pattern=_build_pretokenizer_pattern(0x40000),
    )


def compute_lookahead_bytes(merges: list[tuple[bytes, bytes]]) -> int:
    """Return the maximum number of trailing bytes whose tokens can change when more text is appended.

    A merge across the boundary of the unstable suffix extends that suffix by its left token. The next such
    merge must have a higher rank, and its right token must start with the token that was just added.
    """
    token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        token_ranks.get(part, -1) > rank
        for rank, merge in enumerate(merges)
        for part in merge
    ):
        raise ValueError(
            "a merge comes before one that makes its parts, so no lookahead is sufficient"
        )
    lookahead_by_prefix: dict[bytes, int] = {}
    for left, right in reversed(merges):
        lookahead = len(left) + lookahead_by_prefix.get(left, 0)
        for length in range(1, len(right) + 1):
            lookahead_by_prefix[right[:length]] = max(
                lookahead, lookahead_by_prefix.get(right[:length], 0)
            )
    return max(lookahead_by_prefix.values(), default=0)


@cache
def _build_pretokenizer_pattern(code_points: int) -> re.Pattern[str]:
    """Build the regex that splits text into words, numbers, symbols and whitespace, for the first ``code_points``.

    The character classes come from the tokenizers library, whose Unicode version differs from Python's.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, code_points)]))

    def expand_class(char_class: str) -> str:
        members = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            characters
        )
        codes = np.frombuffer(members.encode("utf-32-le"), "<u4")
        runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    letter = expand_class(r"\p{L}")
    number = expand_class(r"\p{N}")
    space = expand_class(r"\s")
    alternatives = f" ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    return re.compile(f"'(?:s|t|re|ve|m|ll|d)|{alternatives}")


class _PieceTokenCache(dict):
    """Bounded cache that maps complete pre-tokenized pieces to their packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._byte_ids = vocabulary.byte_ids
        self._ranks = vocabulary.ranks
        self._merged_ids = vocabulary.merged_ids

    def __missing__(self, piece: str) -> bytes:
        tokens = _pack_token_ids(self.merge(piece.encode()))
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = tokens
        return tokens

    def merge(self, data: bytes) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until no merge applies."""
        get_rank = self._ranks.get
        merged_ids = self._merged_ids
        ids = list(map(self._byte_ids.__getitem__, data))
        ranks = [*map(get_rank, zip(ids, ids[1:]), repeat(_NO_MERGE)), _NO_MERGE]
        while (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            # Merge consecutive repeats of the same pair without searching again for each one.
            while ranks[index] == rank:
                ids[index] = token = merged_ids[rank]
                del ids[index + 1], ranks[index]
                if index:
                    ranks[index - 1] = get_rank((ids[index - 1], token), _NO_MERGE)
                if index + 1 < len(ids):
                    ranks[index] = get_rank((token, ids[index + 1]), _NO_MERGE)
                    index += 1
        return ids


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Streaming encoder from text chunks to packed token ids. Emits each token as soon as it is final."""

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = _PieceTokenCache(vocabulary)
        self._token_bytes = vocabulary.token_bytes
        self._lookahead = vocabulary.lookahead
        self._basic_pattern = vocabulary.basic_pattern
        self._full_pattern = vocabulary.full_pattern
        self._special_ids = vocabulary.special_ids
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._special_reach = len(longest_first[0]) - 1 if longest_first else 0
        # These buffers are the only streaming state, newest input first: a possible partial special token,
        # the tail of the incomplete piece, and the bytes of that piece whose tokens can still change.
        self._unscanned = ""
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held_back(self) -> int:
        return len(self._unscanned) + len(self._unsplit) + len(self._unmerged)

    def encode(self, data: bytes) -> bytes:
        """Encode a complete text as packed token ids."""
        text = data.decode(errors="replace")
        stops = range(_CHUNK_SIZE, len(text) + _CHUNK_SIZE, _CHUNK_SIZE)
        return b"".join(
            self.feed(text[stop - _CHUNK_SIZE : stop], final=stop >= len(text))
            for stop in stops
        )

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume ``chunk`` and return the tokens it finalises. ``final`` flushes the buffers for the next text."""
        text = self._unscanned + chunk
        stable_end = len(text) if final else len(text) - self._special_reach
        tokens, start = [], 0
        for special in self._special_pattern.finditer(text):
            if special.start() >= stable_end:
                break
            tokens += [
                self._split(text[start : special.start()], final=True),
                _pack_token_ids([self._special_ids[special[0]]]),
            ]
            start = special.end()
        stable_end = max(stable_end, start)
        self._unscanned = text[stable_end:]
        return b"".join([*tokens, self._split(text[start:stable_end], final)])

    def _split(self, chunk: str, final: bool) -> bytes:
        text, self._unsplit = self._unsplit + chunk, ""
        is_bmp_only = text.isascii() or not _NON_BMP_PATTERN.search(text)
        pieces = (self._basic_pattern if is_bmp_only else self._full_pattern).findall(
            text
        )
        incomplete_piece = "" if final or not pieces else pieces.pop()
        if len(incomplete_piece) == 1 and pieces[-1:] == ["'"]:
            incomplete_piece = pieces.pop() + incomplete_piece

        tokens = []
        if pieces and self._unmerged:
            tokens.append(
                _pack_token_ids(
                    self._pieces.merge(self._unmerged + pieces.pop(0).encode())
                )
            )
            self._unmerged = b""
        tokens += map(self._pieces.__getitem__, pieces)
        # Once a piece is longer than any contraction, only its last two characters affect how it continues.
        if len(incomplete_piece) > 3:
            tokens.append(self._advance(incomplete_piece[:-2].encode()))
            incomplete_piece = incomplete_piece[-2:]
        self._unsplit = incomplete_piece
        return b"".join(tokens)

    def _advance(self, data: bytes) -> bytes:
        """Append ``data`` to the incomplete piece and emit the tokens that end before the lookahead window."""
        self._unmerged += data
        stable_bytes = len(self._unmerged) - self._lookahead
        if stable_bytes <= 0:
            return b""
        ids = self._pieces.merge(self._unmerged)
        offsets = np.cumsum([0, *(len(self._token_bytes[token]) for token in ids)])
        n_stable_tokens = np.searchsorted(offsets, stable_bytes, side="right") - 1
        self._unmerged = self._unmerged[offsets[n_stable_tokens] :]
        return _pack_token_ids(ids[:n_stable_tokens])


class Decoder:
    """Streaming decoder from token ids to text. Buffers up to three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self._token_bytes = vocabulary.token_bytes
        self._unfinished = b""

    def decode(self, tokens: bytes | np.ndarray | None) -> str:
        """Decode a complete sequence of token ids, given as an array or packed bytes."""
        ids = (
            tokens
            if isinstance(tokens, np.ndarray)
            else np.frombuffer(tokens or b"", "<u4")
        )
        stops = range(_CHUNK_SIZE, len(ids) + _CHUNK_SIZE, _CHUNK_SIZE)
        return "".join(
            self.feed(ids[stop - _CHUNK_SIZE : stop].tolist(), final=stop >= len(ids))
            for stop in stops
        )

    def feed(self, ids: list[int], final: bool = False) -> str:
        """Consume ``ids`` and return the completed characters. ``final`` flushes the buffer for the next text."""
        data = self._unfinished + b"".join(map(self._token_bytes.get, ids, repeat(b"")))
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text
