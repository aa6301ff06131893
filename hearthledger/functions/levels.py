"""Giving levels: General, Mid-level and Major."""

from __future__ import annotations

from hearthledger.settings import Settings


def giving_level(amount: str, settings: Settings) -> str:
    """Classify an annual total into a giving level. Null maps to 'General'."""
    return f"""CASE WHEN {amount} >= {settings.major_amount} THEN 'Major'
                    WHEN {amount} >= {settings.mid_level_amount} THEN 'Mid-level'
                    ELSE 'General' END"""


def explode_thresholds(settings: Settings) -> str:
    """Build a select expression that emits a (``giving_level``, ``threshold``) row per level above General."""
    stack_args = (
        f"'Mid-level', {settings.mid_level_amount}L, 'Major', {settings.major_amount}L"
    )
    return f"stack(2, {stack_args}) AS (giving_level, threshold)"
