import hashlib
import os
import struct
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest

from hearthledger.llm.bpe import (
    Decoder,
    Encoder,
    decode_tokens,
    encode_and_verify,
    encode_texts,
    load_vocabulary,
    compute_lookahead_bytes,
)
from hearthledger.llm.jobs import token_digests
from tests.llm.corpus import generate_text, table, sort_rows, with_conflicting_columns

FRAGMENTS = [
    *[
        "'",
        "'s",
        "'re",
        "'l",
        "l",
        "ve",
        "r",
        "e",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        "\0",
    ],
    *[
        "a",
        "the",
        "A",
        "12",
        "½",
        "!",
        "...",
        "é",
        "é",
        "漢字",
        "😀",
        "𝒜",
        "\U000323b0",
        " ",
        "﻿",
    ],
    *["<|endoftext|>", "<|endof", "text|>", "<"],
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_vocabulary())


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_chunked_encoding_matches_reference_tokenizer(encoder, library_tokenizer):
    rng = Random(1)
    for _ in range(3000):
        text, chunk_size = "".join(
            rng.choices(FRAGMENTS, k=rng.randrange(25))
        ), rng.choice([1, 2, 3, 7, 100])
        encoded_chunks = [
            encoder.feed(text[start : start + chunk_size])
            for start in range(0, len(text), chunk_size)
        ]
        assert (
            unpack_token_ids(b"".join(encoded_chunks) + encoder.feed("", final=True))
            == library_tokenizer.encode(text).ids
        ), text


def test_encoding_matches_reference_across_unicode_planes(encoder, library_tokenizer):
    code_points = [
        *range(0, 0xD800, 5),
        *range(0xE000, 0x40000, 11),
        *range(0x40000, 0x110000, 997),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert (
        unpack_token_ids(encoder.encode(text.encode()))
        == library_tokenizer.encode(text).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", " ", "\n ", "-=", "0123456789", "é漢"]
)
def test_buffer_stays_bounded_for_long_pretoken(encoder, library_tokenizer, alphabet):
    text = "".join(Random(2).choices(alphabet, k=12_000)) + "x"
    encoded_chunks = []
    for start in range(0, len(text), 211):
        encoded_chunks.append(encoder.feed(text[start : start + 211]))
        assert encoder.held_back <= load_vocabulary().lookahead + 150 < 2_000
    assert (
        unpack_token_ids(b"".join(encoded_chunks) + encoder.feed("", final=True))
        == library_tokenizer.encode(text).ids
    )


def apply_merges_in_order(text, merges):
    tokens = [bytes([byte]) for byte in text]
    for pair in merges:
        for index in range(len(tokens)):
            if tuple(tokens[index : index + 2]) == pair:
                tokens[index : index + 2] = [b"".join(pair)]
    return tokens


def test_tokens_before_lookahead_are_unaffected_by_suffix():
    merges = [(b"c", b"d"), (b"b", b"c"), (b"a", b"b"), (b"ab", b"ab")]
    lookahead = compute_lookahead_bytes(merges)
    assert lookahead == 5
    for text in map(bytes, product(b"abcd", repeat=6)):
        tokens = apply_merges_in_order(b"ab" + text, merges)
        num_stable = (
            np.cumsum([len(token) for token in tokens]) <= 8 - lookahead
        ).sum()
        for suffix in (b"b", b"c", b"d", b"ab"):
            assert (
                apply_merges_in_order(b"ab" + text + suffix, merges)[:num_stable]
                == tokens[:num_stable]
            )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="no lookahead"):
        compute_lookahead_bytes([(b"ab", b"a"), (b"a", b"b")])
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_incremental_decoding_matches_reference_on_invalid_sequences(library_tokenizer):
    decoder = Decoder(load_vocabulary())
    rng = Random(3)
    for _ in range(2000):
        ids = [
            rng.choice(
                [rng.randrange(94, 256)] * 4 + [rng.randrange(50257), 50256, 70000]
            )
            for _ in range(8)
        ]
        text = "".join(decoder.feed([token]) for token in ids) + decoder.feed(
            [], final=True
        )
        assert text == library_tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trips_edge_case_rows(spark, library_tokenizer, packed):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's 😀"),
        (3, "a<|endoftext|>b"),
        (3, "a<|endoftext|>b"),
    ]
    rows.append((4, generate_text(Random(4), 60_000)))
    encoded_df = encode_texts(
        with_conflicting_columns(table(spark, rows), "token_ids", "decoded", "data"),
        packed=packed,
    )
    result = decode_tokens(encoded_df).collect()
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(rows)
    for row in result:
        assert (
            unpack_token_ids(row.token_ids) if packed else row.token_ids
        ) == library_tokenizer.encode(row.text or "").ids
        assert (row.decoded, row.data) == (row.text or "", "own data")


def test_handles_empty_tables_null_ids_and_invalid_bytes(spark):
    assert decode_tokens(encode_texts(table(spark, []))).count() == 0
    tokens_df = table(
        spark, [(None,), ([],), ([64, None, -1, 65],)], "token_ids array<int>"
    )
    assert sort_rows(decode_tokens(tokens_df).select("decoded")) == [
        ("",),
        ("",),
        ("ab",),
    ]
    assert (
        decode_tokens(encode_texts(spark.sql("SELECT string(X'61FF') AS text")))
        .first()
        .decoded
        == "a�"
    )


def test_only_invalid_bytes_fail_verification(spark):
    texts_df = spark.sql(
        "VALUES (1, 'a'), (2, NULL), (3, string(X'61FF')) AS (doc_id, text)"
    )
    assert sort_rows(encode_and_verify(texts_df).select("doc_id", "lossless")) == [
        (1, True),
        (2, True),
        (3, False),
    ]
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "4m"


def test_token_digests_match_reference(spark, data_dir, library_tokenizer):
    expected = []
    for row in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect():
        ids = library_tokenizer.encode(row.text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sort_rows(token_digests(spark, f"{data_dir}/sf0.001")) == sort_rows(expected)
