"""All chat turns in these tests are synthetic."""

from random import Random

import duckdb
import pytest

from hearthledger.llm.chat import MAXIMAL_CONVERSATIONS_SQL, render_conversations
from hearthledger.llm.jobs import chat_transcripts
from tests.llm.corpus import table, sort_rows, with_conflicting_columns

CHAT_LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def assert_matches_sql(rendered_df, log_df):
    expected = (
        duckdb.connect()
        .register("conversations", log_df.toArrow())
        .sql(MAXIMAL_CONVERSATIONS_SQL)
    )
    assert rendered_df.columns == expected.columns
    assert sort_rows(
        row.values() for row in rendered_df.toArrow().to_pylist()
    ) == sort_rows(expected.fetchall())


def test_deduplicates_prefixes_into_maximal_conversations(spark):
    turns = [
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("user", "Bye"),
        ("assistant", "So long"),
    ]
    conversations = {
        1: turns[:2],
        2: turns[:3],
        4: turns,
        3: turns,
        5: [turns[0], ("assistant", "Yes?")],
        6: turns[1::-1],
    }
    rows = [
        (conv_id, conv_id + 2 * i, *turn)
        for conv_id, conv_turns in conversations.items()
        for i, turn in enumerate(conv_turns)
    ]
    result = {
        row.conv_id: row
        for row in render_conversations(table(spark, rows, CHAT_LOG_SCHEMA)).collect()
    }
    assert {
        conv_id: (row.n_turns, row.n_copies) for conv_id, row in result.items()
    } == {3: (4, 2), 5: (2, 1), 6: (2, 1)}
    assert (
        result[5].text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"
    )
    replies = [result[3].text[start:stop] for start, stop in result[3].assistant_spans]
    assert replies == ["Héllo<|im_end|>", "So long<|im_end|>"]


def test_edge_case_rows_match_reference_sql(spark, session_options):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    rows = [(999, 0, "user", "long " * 300_000)]
    for conv_id in [None, *range(400)]:
        for turn in range(rng.randint(1, 5)):
            role = rng.choices(["user", "assistant", None], [12, 4, 1])[0]
            text = rng.choices(["a", "", None, "<|im_end|>"], [12, 2, 1, 1])[0]
            rows += [
                (conv_id, rng.choices([turn, 0, None], [12, 1, 1])[0], role, text)
            ] * rng.choice([1, 1, 2])
    log_df = table(spark, rows, CHAT_LOG_SCHEMA)
    assert_matches_sql(
        render_conversations(
            with_conflicting_columns(
                log_df, "place", "conversation", "position", "part"
            )
        ),
        log_df,
    )


def test_splits_long_conversation_into_parts(spark, session_options):
    session_options({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (conv_id, turn, "assistant", f"t{turn}")
        for conv_id, n_turns in {1: 249, 2: 250}.items()
        for turn in range(n_turns)
    ]
    parts = (
        render_conversations(table(spark, rows, CHAT_LOG_SCHEMA), turns_per_part=100)
        .orderBy("part")
        .collect()
    )
    assert [(part.conv_id, part.part, part.n_turns) for part in parts] == [
        (2, 0, 250),
        (2, 1, 250),
        (2, 2, 250),
    ]
    replies = [
        part.text[start:stop] for part in parts for start, stop in part.assistant_spans
    ]
    assert replies == [f"t{turn}<|im_end|>" for turn in range(250)]


def test_empty_log(spark):
    assert render_conversations(table(spark, [], CHAT_LOG_SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        render_conversations(table(spark, [], CHAT_LOG_SCHEMA), turns_per_part=0)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        chat_transcripts(spark, sample_dir),
        spark.read.parquet(f"{sample_dir}/conversations.parquet"),
    )
