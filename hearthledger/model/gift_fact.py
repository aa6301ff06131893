"""The gift fact table: recent posted gift lines with their household and channel."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import literal, aliased_columns, yes_no
from hearthledger.functions.fiscal import lifecycle_key
from hearthledger.model.credit import join_on_gift
from hearthledger.model.lifecycle import in_history, status_in_year
from hearthledger.operators.joins import skew_safe_join
from hearthledger.settings import Settings
from hearthledger.sources.schemas import GIFT_KEY
from hearthledger.sources.scratch import stage

GIFT_ID = "concat(session_no, '-', gift_no)"

CREDIT_COLUMNS = (
    *GIFT_KEY,
    "gift_dt",
    "fiscal_year",
    "sa_id_type",
    "donor_id",
    "household_id",
)

LINE_COLUMNS = (
    "gift_id",
    "donor_id",
    "household_id",
    "lifecycle_id",
    "sa_id_type",
    "total_gift_amount",
    "gift_type",
    "pledge_gift_no",
    "gift_dt",
    "av_post_dt",
    "tender_type",
    "gift_source",
    "designation",
    "intv_cd",
    "designation_pct",
    "designation_amt",
    "motivation_cd",
    "designation_type",
    "av_fasb_type",
    "station_group",
    "primary_station",
)
FACT_COLUMNS = (*LINE_COLUMNS, "first_time_gift")


def posted_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions that have both the posted status and a post date."""
    return sessions.filter("sess_status = 'P' AND av_post_dt IS NOT NULL").select(
        "session_no", "av_post_dt"
    )


def filter_posted_gifts(gifts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Filter ``gifts`` to posted sessions and add the session's ``av_post_dt``."""
    return skew_safe_join(gifts, posted_sessions(sessions), "session_no", "inner")


class WindowSessions:
    """Pre-shuffle filter that limits tables to sessions that may have posted gifts in the reporting window.

    Session numbers increase in entry order, so nearly all relevant ones are at or above the lowest
    posted in the window, and scans can skip earlier files. The few earlier sessions, with post-dated or
    mistyped gifts, are staged so that Spark has size statistics and can broadcast them if small enough.
    """

    def __init__(
        self, gifts_in_window: DataFrame, sessions: DataFrame, window_start: date | None
    ):
        sessions_in_window = posted_sessions(sessions).filter(
            f"av_post_dt >= {literal(window_start)}"
        )
        self._first = literal(
            sessions_in_window.selectExpr("coalesce(min(session_no), '')").first()[0]
        )
        self._earlier = stage(
            gifts_in_window.filter(f"session_no < {self._first}")
            .select("session_no")
            .distinct()
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        earlier_rows = df.filter(f"session_no < {self._first}").join(
            self._earlier, "session_no", "left_semi"
        )
        return df.filter(f"session_no >= {self._first}").unionByName(earlier_rows)

    def narrow_in_place(self, df: DataFrame) -> DataFrame:
        """Return the same rows as ``narrow`` in a single scan.

        This gives up file skipping but preserves the bucketing that a union would lose.
        """
        flagged = df.join(
            self._earlier.selectExpr("session_no", "true AS _earlier"),
            "session_no",
            "left",
        )
        return flagged.filter(f"session_no >= {self._first} OR _earlier").select(
            *df.columns
        )


def with_channels(gifts: DataFrame, channel_feed: DataFrame) -> DataFrame:
    """Add channel columns, producing one row per gift and distinct channel feed record.

    The feed is deduplicated within the join's own shuffle, so duplicates never fan out a gift's lines.
    """
    channel_struct = "struct(gift_source, station_group, nullif(primary_station, ' ') AS primary_station)"
    channels_by_gift = channel_feed.groupBy(*GIFT_KEY).agg(
        *aliased_columns(_channels=f"collect_set({channel_struct})")
    )
    return (
        join_on_gift(gifts, channels_by_gift, "left")
        .selectExpr("*", "inline_outer(_channels)")
        .drop("_channels")
    )


def with_first_gift_flag(
    gifts: DataFrame, first_gifts: DataFrame, settings: Settings
) -> DataFrame:
    """Add the ``first_time_gift`` flag.

    A correction with the same date and gift number as a first gift is also flagged, unless the
    settings require the session to match too.
    """
    join_keys = {
        "household_id": "household_id",
        "gift_dt": "first_gift_dt",
        "gift_no": "first_gift_no",
    }
    if settings.first_gift_matches_session:
        join_keys["session_no"] = "first_session_no"
    flagged = skew_safe_join(
        gifts,
        first_gifts.select(*aliased_columns(**join_keys, _first="true")),
        list(join_keys),
    )
    return flagged.select("*", *aliased_columns(first_time_gift=yes_no("_first"))).drop(
        "_first"
    )


def with_donor_status(
    gifts: DataFrame, counted_gifts: DataFrame, years: range, settings: Settings
) -> DataFrame:
    """Add ``first_time_gift``, and ``lifecycle_status`` for the year in ``years`` matching the lifecycle key."""
    first_gift = f"min(struct(isnull(gift_dt), gift_dt, {', '.join(GIFT_KEY)})) FILTER (WHERE household_id IS NOT NULL)"
    giving_years = f"collect_set(fiscal_year) FILTER (WHERE {in_history(settings)})"
    households = counted_gifts.groupBy("household_id").agg(
        *aliased_columns(_first=first_gift, history_years=giving_years)
    )
    match_columns = [
        "gift_dt",
        "gift_no",
        *(["session_no"] if settings.first_gift_matches_session else []),
    ]
    is_first = " AND ".join(f"{column} = _first.{column}" for column in match_columns)
    # Lifecycle keys use a two-digit year, so a gift dated a century later maps to the same key.
    lifecycle_year = f"({years.start} + pmod(fiscal_year - {years.start}, 100))"
    status = (
        f"if({lifecycle_year} < {years.stop}, {status_in_year(lifecycle_year)}, NULL)"
    )
    status_columns = aliased_columns(
        first_time_gift=yes_no(is_first), lifecycle_status=status
    )
    return skew_safe_join(gifts, households, "household_id").select(
        *gifts.columns, *status_columns
    )


def build_fact_rows(
    gifts: DataFrame, lines: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build fact rows by joining ``gifts``, which must already be deduplicated, to their distinct lines.

    A gift without lines gets one row with null line columns. Lines are shuffled to match the gifts'
    existing partitioning, so wide gift rows are never shuffled and one task handles all of a gift's
    distinct lines. ``total_gift_amount`` repeats on every line, so reports should sum ``designation_amt``.
    """
    gifts_with_ids = gifts.select(
        "*",
        *aliased_columns(
            gift_id=GIFT_ID,
            lifecycle_id=lifecycle_key("fiscal_year"),
            total_gift_amount="gift_amt",
        ),
    )
    return join_on_gift(gifts_with_ids, lines.distinct(), "left").select(*columns)
