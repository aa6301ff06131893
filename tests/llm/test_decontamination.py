from random import Random

import pytest

from hearthledger.llm.decontamination import (
    find_best_match,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from hearthledger.llm.jobs import benchmark_leaks
from tests.llm.corpus import generate_text, table, sort_rows, with_conflicting_columns

ITEM_SCHEMA = "item_id bigint, text string"
# A synthetic benchmark question.
QUESTION = "Which of the seven blue lanterns hangs above the northern gate?"


def reference_edit_distance(item, words):
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(words, start=1):
        previous, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    previous[i] + (word != item_word),
                    previous[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = Random(1)
    for length in [*range(1, 20)] * 20 + [63, 64, 65, 200]:
        item = rng.choices("abc", k=length)
        words = rng.choices("abcd", k=rng.randrange(2 * length + 5))
        assert find_best_match(item, words) == reference_edit_distance(item, words)


@pytest.mark.parametrize("block_bytes", [4_000_000, 300])
def test_leaks_match_brute_force(spark, block_bytes):
    rng = Random(2)
    items = [
        rng.choices("abcdef", k=length)
        for length in (4, 5, 9, 10, 14, 15, 21, 30, 45, 70)
    ]
    docs = []
    for _ in range(120):
        words = list(rng.choice(items))
        for _ in range(rng.randrange(len(words) // 3 + 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = rng.choices(
                "abxy", k=rng.randrange(2)
            )
        prefix, suffix = (
            rng.choices("abcdef", k=rng.choice([0, 15])) for _ in range(2)
        )
        docs.append(prefix + words + suffix)
    distances = [
        (doc_id, item_id, *reference_edit_distance(item, doc))
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    ]

    docs_df = table(spark, list(enumerate(map(" ".join, docs))))
    leaks_df = find_leaks(
        docs_df,
        table(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    assert sort_rows(leaks_df.drop("text_key")) == sort_rows(
        row for row in distances if row[2] <= len(items[row[1]]) // 5
    )


@pytest.fixture(scope="module")
def odd(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, ""),
        (4, "the"),
        (None, "七盏蓝灯挂在北门上"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "Which of the seven dwarfs"),
        (None, "the gate"),
        (7, "clean"),
        (7, "clean"),
    ]
    reworded = "So: WHICH of the seven green\nlanterns, hangs above northern gate"
    block_boundary_text = (
        "word " * (2**20 // 5 - 4) + f"{QUESTION} {generate_text(Random(3), 100)}"
    )
    contaminated_rows = [
        (3, reworded),
        (None, QUESTION),
        (5, QUESTION),
        (5, QUESTION),
        (6, block_boundary_text),
    ]
    contaminated_rows.append((8, "问七盏红灯挂在北门上吗"))
    docs_df = with_conflicting_columns(
        table(spark, clean_rows + contaminated_rows),
        "text_key",
        "row",
        "leaks",
        "item_id",
    )
    return (
        docs_df,
        with_conflicting_columns(table(spark, items, ITEM_SCHEMA), "doc_id"),
        clean_rows,
        contaminated_rows,
    )


def test_flags_contamination_in_edge_case_rows(odd):
    docs_df, benchmark_df, clean_rows, contaminated_rows = odd
    expected = [
        *((doc_id, False, 0) for doc_id, _ in clean_rows),
        *((doc_id, True, 1) for doc_id, _ in contaminated_rows),
    ]
    assert sort_rows(
        flag_contaminated(docs_df, benchmark_df).drop("leaks")
    ) == sort_rows(expected)


def test_preserves_clean_rows(odd):
    docs_df, benchmark_df, clean_rows, _ = odd
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sort_rows(
        clean_df.select("doc_id", "text")
    ) == sort_rows(clean_rows)


def test_empty_tables(spark, odd):
    docs_df, benchmark_df, *_ = odd
    assert flag_contaminated(table(spark, []), benchmark_df).isEmpty()
    assert (
        drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)).count()
        == docs_df.count()
    )


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    docs, items = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc.doc_id,) for doc in docs if any(item.text in doc.text for item in items)
    ]
    flagged_df = (
        benchmark_leaks(spark, sample_dir).filter("contaminated").select("doc_id")
    )
    assert expected and sort_rows(flagged_df) == sort_rows(expected)
