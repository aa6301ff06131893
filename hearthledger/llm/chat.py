"""Render chat logs as training text, dropping conversations that are a prefix of a longer one.

A service that logs the full history on every request stores many snapshots of each conversation. To
deduplicate them, each turn gets a rolling prefix hash. A conversation whose final hash matches a non-final
hash of another is a snapshot of it, and is removed with an anti-join before any text is rendered.

Prefix hashing sorts and hashes only digests, and the texts are shuffled once. Running sums use evenly sized
range buckets and long conversations are rendered in parts, so no task holds a very large conversation in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import literal, aliased_columns
from hearthledger.operators.joins import skew_safe_join
from hearthledger.operators.running import add_range_buckets, add_running_totals
from hearthledger.sources.scratch import stage

TURNS_PER_PART = 4_096

# ChatML turn delimiters, and the escaped form of their prefix for logs that already contain it.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_MARK, _DEFUSED_MARK = "<|im_", "< |im_"

_TURN_KEY = ["conversation", "place"]
# The conversation key as a string, so the aggregation and the join can share one shuffle.
_FLAT_KEY = "to_json(conversation)"

# DuckDB equivalent of ``render_conversations`` for single-part conversations.
MAXIMAL_CONVERSATIONS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations
), logged AS (
    SELECT conv_id, list([role, text] ORDER BY
        turn NULLS LAST,
        coalesce(list_position(['system', 'user', 'assistant'], role), 4),
        sha256(length(role) || ':' || role || text)
    ) AS turns
    FROM turns GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies, turns, [
        '<|im_start|>' || replace(turn[1] || chr(10) || turn[2], '<|im_', '< |im_') || '<|im_end|>' || chr(10)
        FOR turn IN turns
    ] AS lines
    FROM logged AS shorter
    WHERE NOT EXISTS (
        SELECT 1 FROM logged AS longer
        WHERE len(longer.turns) > len(shorter.turns) AND longer.turns[:len(shorter.turns)] = shorter.turns
    )
    GROUP BY turns
)
SELECT conv_id, 0::BIGINT AS part, len(turns) AS n_turns, n_copies, array_to_string(lines, '') AS text, [
    {
        'start': length(array_to_string(lines[:n], '')) - length(lines[n]) + length('<|im_start|>assistant') + 1,
        'stop': length(array_to_string(lines[:n], '')) - 1
    }
    FOR n IN generate_series(1, len(turns)) IF turns[n][1] = 'assistant'
] AS assistant_spans
FROM maximal
"""


def render_conversations(
    chat_log: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render the conversations in ``chat_log`` that are not a proper prefix of another conversation.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``part`` (zero-based, one per
    ``turns_per_part`` turns), the conversation's ``n_turns`` and ``n_copies``, the part's ChatML ``text``, and
    its ``assistant_spans``: zero-based character ranges to train on, each covering a reply and its end delimiter.

    Identical conversations are deduplicated to the lowest id; turn numbers are only used for ordering.
    Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by role (system,
    user, assistant, others) and then by digest. Null turn numbers sort last, a null role becomes ``unknown``,
    a null text becomes empty, and rows with a null id form one conversation. ChatML delimiters in the log are
    escaped. Text is never truncated, empty input gives an empty result, and extra columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    turns = _normalise_turns(chat_log)
    prefixes = stage(_with_prefix_hashes(turns.select(*_TURN_KEY).distinct()))
    retained_parts = _find_maximal_conversations(prefixes).selectExpr(
        "conversation.conv_id",
        f"{_FLAT_KEY} AS flat_key",
        f"explode(sequence(0, (n_turns - 1) DIV {turns_per_part})) AS part",
        "n_turns",
        "n_copies",
    )
    # Few turns fall outside the first part. Staging gives Spark their size, so it can broadcast them.
    overflow_turns = prefixes.select(
        *_TURN_KEY, *aliased_columns(part=f"(position - 1) DIV {turns_per_part}")
    ).filter("part > 0")
    turns_by_part = (
        skew_safe_join(turns, stage(overflow_turns), _TURN_KEY)
        .groupBy(*aliased_columns(flat_key=_FLAT_KEY, part="coalesce(part, 0)"))
        .agg(
            *aliased_columns(turns="sort_array(collect_set(struct(place, role, text)))")
        )
    )
    return _render_parts(
        turns_by_part.join(stage(retained_parts), ["flat_key", "part"])
    )


def _normalise_turns(chat_log: DataFrame) -> DataFrame:
    """Return null-filled ``role`` and ``text`` with two non-null keys: ``conversation`` and the sort key ``place``."""
    filled = chat_log.select(
        "conv_id",
        "turn",
        *aliased_columns(role="coalesce(role, 'unknown')", text="coalesce(text, '')"),
    )
    role_order = "CASE role WHEN 'system' THEN 1 WHEN 'user' THEN 2 WHEN 'assistant' THEN 3 ELSE 4 END"
    digest = "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))"
    sort_key = f"struct(isnull(turn) AS unnumbered, turn, {role_order} AS speaker, {digest} AS digest)"
    conversation_key = "struct(isnull(conv_id) AS unnamed, conv_id)"
    return filled.select(
        *aliased_columns(conversation=conversation_key, place=sort_key), "role", "text"
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and rolling ``prefix_hash``, and the conversation's ``n_turns``.

    The hash is a running sum over two 64-bit lanes of a digest of each turn and its position.
    """
    bucketed = add_range_buckets(turns, _TURN_KEY)
    numbered = add_running_totals(
        bucketed,
        ["conversation"],
        ["place"],
        "_range",
        {"position": "1"},
        None,
        {"n_turns": "1"},
    )
    hash_terms = stage(numbered).select(
        "*",
        *aliased_columns(term="sha2(concat(position, ':', hex(place.digest)), 256)"),
    )
    hash_lanes = {
        name: f"CAST(conv(substring(term, {start}, 16), 16, 10) AS DECIMAL(20))"
        for name, start in {"high": 1, "low": 17}.items()
    }
    running_sums = add_running_totals(
        hash_terms, ["conversation"], ["position"], "_range", hash_lanes
    )
    return running_sums.select(
        *_TURN_KEY,
        "position",
        "n_turns",
        *aliased_columns(prefix_hash="struct(high, low)"),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate by final hash and drop proper prefixes. Returns ``conversation``, ``n_turns`` and ``n_copies``."""
    by_final_hash = prefixes.filter("position = n_turns").groupBy(
        "prefix_hash", "n_turns"
    )
    deduplicated = by_final_hash.agg(
        *aliased_columns(conversation="min(conversation)", n_copies="count(*)")
    )
    proper_prefixes = (
        prefixes.filter("position < n_turns").select("prefix_hash").distinct()
    )
    return deduplicated.join(proper_prefixes, "prefix_hash", "left_anti").drop(
        "prefix_hash"
    )


def _render_parts(parts: DataFrame) -> DataFrame:
    def escape_delimiters(column: str) -> str:
        return f"replace({column}, {literal(_MARK)}, {literal(_DEFUSED_MARK)})"

    lines = f"""transform(turns, turn -> struct(
        turn.role = 'assistant' AS trained,
        concat({literal(TURN_START)}, {escape_delimiters("turn.role")}, '\\n') AS header,
        concat({escape_delimiters("turn.text")}, {literal(TURN_END)}) AS body))"""
    start = "so_far.length + length(line.header)"
    stop = f"{start} + length(line.body)"
    spans = f"""aggregate(
        lines,
        struct(0L AS length, CAST(array() AS ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>) AS spans),
        (so_far, line) -> struct(
            {stop} + 1 AS length,
            if(line.trained, so_far.spans || array(struct({start} AS start, {stop} AS stop)), so_far.spans) AS spans),
        so_far -> so_far.spans)"""
    text = "array_join(transform(lines, line -> concat(line.header, line.body, '\\n')), '')"
    with_lines = parts.select("*", *aliased_columns(lines=lines))
    return with_lines.select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        *aliased_columns(text=text, assistant_spans=spans),
    )
