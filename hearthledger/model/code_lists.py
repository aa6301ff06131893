"""Sorted lists of each person's constituent types, service indicators and stewardship involvements.

Each list is stored as a warehouse string of at most 4,000 bytes. Longer lists are truncated to their
leading codes and suffixed with ``,...(N)``, where N is the number of omitted codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthledger.functions.expressions import aliased_columns

MAX_LIST_BYTES = 4_000
# Bytes available for codes after reserving space for the truncation suffix.
SHORTENED_LIST_BYTES = 3_972
MAX_CONSTITUENT_TYPES = 999

# Number of salt buckets used to prune a person's distinct codes in parallel before collecting them.
SALTS = 64

# The source system reopens a code by setting its start date later than its previous end date.
_IS_OPEN_ENDED = "(end_dt IS NULL OR end_dt < start_dt)"
LIST_FILTERS = {
    "constituent_types": "code_set = 'TYPE' AND past_flg != 'N'",
    "service_indicators": f"code_set = 'SERVICE' AND {_IS_OPEN_ENDED}",
    "involvement_codes": f"code_set = 'INVOLVEMENT' AND category = 'STEW' AND {_IS_OPEN_ENDED}",
}


def build_code_lists(person_codes: DataFrame) -> DataFrame:
    """Build the three comma-separated lists, with one row per person who has a qualifying code."""
    repeated_codes = "if(needed > 0, array_repeat(code, needed), NULL)"
    aggregates, sliced_lists = {}, {}
    for name in LIST_FILTERS:
        list_filter = f"FILTER (WHERE list = '{name}')"
        entry_count = f"sum(copies) {list_filter}"
        if name == "constituent_types":
            entry_count = f"if({entry_count} > {MAX_CONSTITUENT_TYPES}, {MAX_CONSTITUENT_TYPES}, {entry_count})"
        aggregates |= {
            name: f"sort_array(flatten(collect_list({repeated_codes}) {list_filter}))",
            f"all_{name}": entry_count,
        }
        sliced_lists[name] = expr(
            f"slice({name}, 1, int(least(all_{name}, size({name}))))"
        )
    people = (
        _select_leading_codes(person_codes)
        .groupBy("emplid")
        .agg(*aliased_columns(**aggregates))
        .withColumns(sliced_lists)
    )
    formatted_lists = {
        name: f"nvl2(all_{name}, {_format_code_list(name, f'all_{name}')}, NULL)"
        for name in LIST_FILTERS
    }
    return people.select("emplid", *aliased_columns(**formatted_lists))


def _select_leading_codes(person_codes: DataFrame) -> DataFrame:
    """Count each code's occurrences (``copies``) and how many are ``needed`` to build the list.

    An occurrence that starts past the byte limit within its salt bucket is also past it in the full
    list. The data collected per list is therefore bounded by about ``SALTS`` times the byte limit,
    regardless of how many codes a person has.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in LIST_FILTERS.items()
    )
    code_counts = (
        person_codes.select(
            "emplid", "code", *aliased_columns(list=f"CASE {when_clauses} END")
        )
        .filter("code IS NOT NULL AND list IS NOT NULL")
        .groupBy("emplid", "list", "code")
        .agg(*aliased_columns(copies="count(*)", width="octet_length(code) + 1"))
    )
    preceding_window = f"""(PARTITION BY emplid, list, pmod(hash(code), {SALTS}) ORDER BY code
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    remaining_bytes = f"{MAX_LIST_BYTES} + 1 - coalesce(sum(copies * width) OVER {preceding_window}, 0)"
    return code_counts.select("*", *aliased_columns(room=remaining_bytes)).select(
        "*",
        *aliased_columns(
            needed="if(room < 0, 0, int(least(copies, room DIV width + 1)))"
        ),
    )


def _format_code_list(codes: str, entry_count: str) -> str:
    """Return SQL that joins ``codes``, truncating if needed. ``entry_count`` is the full list's length."""
    full_list = f"array_join({codes}, ',')"
    cumulative_bytes = "so_far.bytes + 1 + octet_length(code)"
    retained_count = f"""aggregate(
        {codes},
        named_struct('bytes', -1L, 'codes', 0),
        (so_far, code) -> named_struct(
            'bytes', {cumulative_bytes}, 'codes', so_far.codes + int({cumulative_bytes} <= {SHORTENED_LIST_BYTES})),
        so_far -> so_far.codes)"""
    truncated_list = f"concat(array_join(slice({codes}, 1, {retained_count}), ','), ',...(', {entry_count} - {retained_count}, ')')"
    return f"if(octet_length({full_list}) <= {MAX_LIST_BYTES}, {full_list}, {truncated_list})"
