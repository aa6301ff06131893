"""SQL string helpers for the source system's text conventions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

# Street suffixes and their postal abbreviations.
STREET_SUFFIXES = {
    "AVENUE": "AVE",
    "COURT": "CT",
    "DRIVE": "DR",
    "LANE": "LN",
    "ROAD": "RD",
    "STREET": "ST",
}


def is_populated(column: str) -> str:
    """Return a predicate that excludes null and a single space, the source's missing-value sentinel."""
    return f"{column} != ' '"


def blank_to_null(column: str) -> str:
    """Convert empty strings and the single-space sentinel to null, leaving other values unchanged."""
    return f"if({column} IN ('', ' '), NULL, {column})"


def ascii_upper(column: str) -> str:
    """Uppercase ASCII letters only, so that non-ASCII characters never map to ASCII letters."""
    return f"translate({column}, '{ascii_lowercase}', '{ascii_uppercase}')"


def matches(column: str, pattern: str) -> str:
    """Return a predicate that is true if the entire value matches a regular expression."""
    return rf"{column} RLIKE r'\A(?:{pattern})\z'"


def is_mailable_postal(column: str) -> str:
    return matches(column, "[0-9]{5}")


def normalise_street(column: str) -> str:
    """Normalise ASCII case, whitespace, punctuation and suffix spelling in a street address."""
    street_expr = rf"trim(regexp_replace({ascii_upper(column)}, r'[ \t\r\n,.]+', ' '))"
    for suffix, abbreviation in STREET_SUFFIXES.items():
        street_expr = (
            rf"regexp_replace({street_expr}, r'(?<![^ ]){suffix}\z', '{abbreviation}')"
        )
    return street_expr


def descending_sort_key(column: str) -> str:
    """Build a string key whose ascending order matches the descending order of ``column``.

    Every byte is complemented. The ``~`` terminator sorts after all hex digits, so a value sorts after
    any longer value it is a prefix of.
    """
    return (
        f"concat(translate(hex({column}), '0123456789ABCDEF', 'FEDCBA9876543210'), '~')"
    )
