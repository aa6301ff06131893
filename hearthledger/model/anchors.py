"""Anchor dates that determine which fiscal years the warehouse reports on.

Anchors are based on the latest posted gift rather than the calendar, so a new fiscal year appears only
once it has data. Lifecycle rows roll over on the first day of the year; the gift fact table retains
its oldest year for an additional grace period.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from hearthledger.functions.expressions import literal, aliased_columns
from hearthledger.operators.calendars import build_date_spine
from hearthledger.settings import Settings


class Anchor(NamedTuple):
    """Reporting anchor for a single as-of date. All fields are None if no gift has been posted."""

    max_gift_dt: date | None
    anchor_fy: int | None
    window_start: date | None

    def years_from(self, first_fy: int) -> range:
        return (
            range(0) if self.anchor_fy is None else range(first_fy, self.anchor_fy + 1)
        )

    def latest_years(self, count: int) -> range:
        return (
            range(0)
            if self.anchor_fy is None
            else self.years_from(self.anchor_fy - count + 1)
        )


def _anchor_columns(settings: Settings) -> list[Column]:
    fiscal = settings.fiscal
    window_fy = fiscal.year_sql(f"date_sub(max_gift_dt, {settings.window_grace_days})")
    return aliased_columns(
        anchor_fy=fiscal.year_sql("max_gift_dt"),
        window_start=fiscal.first_day_sql(
            f"{window_fy} - {settings.reported_years - 1}"
        ),
    )


def _get_latest_posted_dates(
    gift_details: DataFrame, sessions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the ``latest`` gift date per session and ``as_of`` date.

    Includes every session with a post date, regardless of status. Gifts before ``start_date`` are
    grouped under that date. Gifts are stored by session, so few rows are shuffled.
    """
    return (
        gift_details.filter(f"gift_dt <= {literal(end_date)}")
        .groupBy(
            "session_no",
            *aliased_columns(as_of=f"greatest(gift_dt, {literal(start_date)})"),
        )
        .agg(*aliased_columns(latest="max(gift_dt)"))
        .join(sessions.filter("av_post_dt IS NOT NULL"), "session_no", "left_semi")
    )


def find_anchor(
    gift_details: DataFrame, sessions: DataFrame, settings: Settings
) -> Anchor:
    """Return the anchor for the as-of date, collected to the driver to enable predicate pushdown."""
    posted_dates = _get_latest_posted_dates(
        gift_details, sessions, settings.as_of, settings.as_of
    )
    return Anchor(
        *posted_dates.agg(*aliased_columns(max_gift_dt="max(latest)"))
        .select("*", *_anchor_columns(settings))
        .first()
    )


def daily_anchors(
    gift_details: DataFrame, sessions: DataFrame, start_date: date, settings: Settings
) -> DataFrame:
    """Return the anchor for each run date from ``start_date`` through the as-of date."""
    posted_dates = _get_latest_posted_dates(
        gift_details, sessions, start_date, settings.as_of
    )
    latest_by_day = posted_dates.groupBy("as_of").agg(
        *aliased_columns(latest="max(latest)")
    )
    date_spine = build_date_spine(
        gift_details.sparkSession, start_date, settings.as_of, "as_of"
    )
    return (
        date_spine.join(latest_by_day, "as_of", "left")
        .select(
            "as_of", *aliased_columns(max_gift_dt="max(latest) OVER (ORDER BY as_of)")
        )
        .select("*", *_anchor_columns(settings))
    )
