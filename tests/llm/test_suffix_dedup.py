import hashlib
import re
from collections import Counter
from random import Random

import pytest

from hearthledger.llm.jobs import repeated_passages
from hearthledger.llm.suffix_dedup import remove_repeated_bytes, remove_repeats
from hearthledger.llm.suffix_sort import deep_shallow_order
from tests.llm.corpus import generate_text, table, sort_rows, with_conflicting_columns


def reference_remove_repeated_spans(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + window]
        for _, data in texts
        for start in range(len(data) - window + 1)
    )
    for doc_id, data in texts:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"\1" * window
        removed_spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        yield doc_id, len(data), removed_spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def reference_shared_substring_flags(rows, ngram_size):
    texts = [(text or "").encode().split() for _, text in rows]
    ngrams_per_doc = [
        {
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        }
        for words in texts
    ]
    doc_frequency = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    return [
        any(doc_frequency[ngram] > 1 for ngram in ngrams) for ngrams in ngrams_per_doc
    ]


def assert_matches_brute_force(docs_df, rows, window, **options):
    result = remove_repeated_bytes(docs_df, window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_repeated_spans(rows, window))


@pytest.mark.parametrize("shallow_bytes", [0, 8, 24, 100])
def test_deep_shallow_order_is_sorted(shallow_bytes):
    rng = Random(1)
    strings = [bytes(rng.choices([0, 7, 255], [1, 40, 1], k=45)) for _ in range(1500)]
    order = deep_shallow_order(strings, shallow_bytes)
    assert sorted(order) == list(range(len(strings))) and [
        strings[i] for i in order
    ] == sorted(strings)


def generate_overlapping_texts(rng, window):
    """Generate texts that share passages of roughly the window length, including one passage common to many texts."""
    texts = [generate_text(rng, window)]
    common = generate_text(rng, window)[: window - 3]
    for _ in range(120):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        excerpt = source[
            start : start + window + rng.choice([-9, -2, -1, 0, 1, window])
        ]
        periodic = rng.choice(
            ["a", "ab ", "né", generate_text(rng, 4)]
        ) * rng.randrange(window)
        texts.append(
            "".join(
                rng.sample(
                    [
                        excerpt,
                        common,
                        periodic,
                        generate_text(rng, 3),
                        generate_text(rng, 40),
                    ],
                    3,
                )
            )
        )
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("window", "bucket_limit"), [(8, 3), (21, 50_000), (21, 3), (64, 20), (400, 50_000)]
)
def test_overlapping_texts_match_brute_force_across_bucket_limits(
    spark, window, bucket_limit
):
    rows = generate_overlapping_texts(Random(window), window)
    assert_matches_brute_force(
        table(spark, rows), rows, window, bucket_limit=bucket_limit
    )


def test_edge_case_rows(spark):
    rng = Random(2)
    long_text = generate_text(rng, 20_000)
    duplicate_text = generate_text(rng, 100)
    window_text = "".join(rng.choices("abcdefgh", k=400))
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, long_text),
        (5, "z" * 100_000),
    ]
    rows += [
        (None, long_text[30_000:36_000]),
        (6, window_text),
        (7, window_text[:200]),
        (8, window_text[200:]),
        (9, window_text[:399] + "!"),
    ]
    rows += [(10, "y" * 400), (11, "x" * 401)]
    assert_matches_brute_force(
        with_conflicting_columns(
            table(spark, rows), "data", "text_key", "spans", "cut"
        ),
        rows,
        400,
    )
    assert remove_repeated_bytes(table(spark, [])).isEmpty()


def test_preserves_valid_utf8_and_other_columns(spark):
    passage = "0123456789abcdefghij"
    rows = [
        (1, f"one {passage}é!"),
        (2, f"two-{passage}è?"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, "untouched"),
    ]
    result_df = remove_repeats(
        with_conflicting_columns(table(spark, rows), "rest", "row"), min_bytes=20
    )
    expected = [(1, "one !"), (2, "two-?"), *rows[3:]]
    assert sort_rows(result_df) == sort_rows(
        (*row, "own rest", "own row") for row in expected
    )


def test_removes_short_passages_that_meet_min_words(spark):
    above_threshold, below_threshold = (
        " ".join(f"{prefix}{n:02}" for n in range(n_words))
        for prefix, n_words in [("w", 52), ("brief", 45)]
    )
    rows = [
        (1, f"a{above_threshold}"),
        (2, f"b{above_threshold}"),
        (3, f"c{below_threshold}"),
        (4, f"d{below_threshold}"),
    ]
    assert sort_rows(remove_repeats(table(spark, rows), min_words=51)) == [
        (1, "a"),
        (2, "b"),
        *rows[2:],
    ]


@pytest.mark.parametrize(("length", "bucket_limit"), [(5, 3), (51, 50_000), (51, 8)])
def test_shared_passages_match_brute_force_across_bucket_limits(
    spark, length, bucket_limit
):
    rng = Random(length)
    texts = [generate_text(rng, 3 * length)]
    common = generate_text(rng, length - 1)
    for _ in range(80):
        source = rng.choice(texts).split()
        start = rng.randrange(len(source))
        excerpt = " ".join(source[start : start + length + rng.choice([-2, -1, 0, 1])])
        periodic = " ".join(
            [generate_text(rng, rng.choice([1, 3, 2 * length]))]
            * rng.choice([1, 12, 2 * length])
        )
        texts.append(
            " ".join(
                rng.sample(
                    [
                        excerpt,
                        common,
                        periodic,
                        generate_text(rng, 3),
                        generate_text(rng, 40),
                    ],
                    3,
                )
            )
        )
    rows = list(enumerate(texts))
    expected = reference_shared_substring_flags(rows, length)
    result_df = remove_repeated_bytes(
        table(spark, rows), 100_000, bucket_limit, shared_words=length
    )
    assert 10 < sum(expected) < 70
    assert sort_rows(result_df.select("doc_id", "shares_passage")) == sort_rows(
        enumerate(expected)
    )


def test_job_flags_shared_passages_below_removal_threshold(spark, tmp_path):
    # Synthetic texts. Single-letter words fit a 51-word passage into only 101 bytes.
    rng = Random(3)
    passage, duplicate_text, unshared_text, short_text = (
        " ".join(rng.choices("abcdefgh", k=n_words)) for n_words in (51, 51, 60, 50)
    )
    flagged_rows = [
        (1, passage),
        (2, f"{generate_text(rng, 4_070)} {passage} end"),
        (None, passage.replace(" ", "\n ")),
    ]
    flagged_rows += [
        (3, duplicate_text),
        (3, duplicate_text),
        (4, "x " * 51),
        (5, "x " * 150),
    ]
    unflagged_rows = [
        (6, f"{unshared_text} and {unshared_text}"),
        (7, f"one {short_text} two"),
        (8, f"{short_text}   "),
        (9, f"{short_text}   "),
    ]
    unflagged_rows += [(10, "y " * 150), (1, None), (None, "")]
    table(spark, flagged_rows + unflagged_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = repeated_passages(spark, str(tmp_path))
    expected = [(doc_id, 0, True) for doc_id, _ in flagged_rows] + [
        (doc_id, 0, False) for doc_id, _ in unflagged_rows
    ]
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "shares_passage",
    ]
    assert sort_rows(
        result_df.select("doc_id", "n_removed", "shares_passage")
    ) == sort_rows(expected)
    assert remove_repeated_bytes(table(spark, []), shared_words=51).isEmpty()


def test_job_matches_brute_force(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    shared_flags = reference_shared_substring_flags(rows, 51)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(removed_spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
            shares_passage,
        )
        for (doc_id, n_bytes, removed_spans, remaining_bytes), shares_passage in zip(
            reference_remove_repeated_spans(rows, 400), shared_flags
        )
    ]
    assert sort_rows(repeated_passages(spark, f"{data_dir}/sf0.001")) == sort_rows(
        expected
    )
