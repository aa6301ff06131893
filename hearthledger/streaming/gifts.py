"""Streaming jobs that maintain gift-level tables and daily aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.expressions import aliased_columns, sort_key, total
from hearthledger.functions.text import blank_to_null
from hearthledger.model.credit import PARTY_ID, PRECEDENCE_KEY, with_household
from hearthledger.model.eligibility import cash_gifts
from hearthledger.model.gift_fact import posted_sessions
from hearthledger.operators.joins import skew_safe_join
from hearthledger.settings import DEFAULTS, Settings
from hearthledger.sources.extracts import Sources
from hearthledger.sources.schemas import GIFT_KEY
from hearthledger.sources.upsert import (
    partition_by_gift_number,
    read_matching_rows,
    upsert,
)
from hearthledger.sources.warehouse import Warehouse
from hearthledger.streaming.runner import (
    MergeOnReadTable,
    is_batch_pending,
    model_of_people,
    run_stream,
)

CHANNEL_COLUMNS = ("gift_source", "station_group", "primary_station")

# Target row count per task when merging a batch of gifts and recognition rows.
CLAIMS_PER_TASK = 500_000

_DAY_KEY = ["gift_dt", "tender_type"]
_DAILY_AGGREGATES = {
    "gifts": "sum(gifts)",
    "amount": total("amount"),
    "largest_gift": "max(largest_gift)",
}


def stream_daily_giving(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate daily giving by tender type, including late-arriving gifts.

    Most gifts arrive before their session is posted, so totals are also grouped by session. Posting
    status is resolved at read time by joining to the current sessions.
    """
    table = MergeOnReadTable(
        Warehouse(spark, settings.warehouse_dir).table("daily_giving_by_session"),
        _merge_session_totals,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        measures = aliased_columns(
            gifts="1", amount="gift_amt_entry", largest_gift="gift_amt_entry"
        )
        table.fold(
            batch_id,
            cash_gifts(batch_df, settings).select("session_no", *_DAY_KEY, *measures),
        )

    sources = Sources(spark, source_dir, settings)
    session_totals_df = table.run(
        sources.stream("gift_details", files_per_batch), process_batch, interval
    )
    joined_df = skew_safe_join(
        session_totals_df, posted_sessions(sources["gift_sessions"]), "session_no"
    )
    return joined_df.groupBy(*_DAY_KEY).agg(
        *aliased_columns(
            **_DAILY_AGGREGATES, posted_amount=total("amount", "isnotnull(av_post_dt)")
        )
    )


def _merge_session_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("session_no", *_DAY_KEY).agg(
        *aliased_columns(**_DAILY_AGGREGATES)
    )


def stream_gift_credits(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Credit gifts to households from separate gift and recognition streams.

    Either side can be arbitrarily late, so a stream-stream join would need unbounded state. Instead,
    both streams are merged into one stored row per gift, holding the gift details once available and
    the highest-precedence recognition row so far. Executors keep no state. Only gifts with both
    sides present are returned.
    """
    sources = Sources(spark, source_dir, settings)
    table = MergeOnReadTable(
        Warehouse(spark, settings.warehouse_dir).table("gift_claims"),
        _merge_gift_versions,
    )
    gift_stream = sources.stream("gift_details", files_per_batch).select(
        *GIFT_KEY, *aliased_columns(gift="struct(gift_dt, gift_amt)")
    )
    recognition_stream = sources.stream("gift_recognition", files_per_batch).select(
        "*", *aliased_columns(donor_id=PARTY_ID)
    )
    credit_expr = (
        f"struct({PRECEDENCE_KEY} AS precedence, sa_id_type, donor_id, household_id)"
    )

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # Size partitions by row count because these rows are much larger in memory than in shuffle files.
        num_partitions = max(
            rows.count() // CLAIMS_PER_TASK + 1, spark.sparkContext.defaultParallelism
        )
        recognition_df = rows.filter("gift IS NULL")
        gifts_df = rows.filter("gift IS NOT NULL")
        with model_of_people(
            recognition_df, Sources(spark, source_dir, settings), settings
        ) as model:
            enriched_df = with_household(
                recognition_df, model.people, spread_by="gift_no"
            )
            combined_df = enriched_df.unionByName(
                gifts_df, allowMissingColumns=True
            ).repartition(num_partitions, *GIFT_KEY)
            credit_columns = aliased_columns(
                credit=f"if(gift IS NULL, {credit_expr}, NULL)",
                recognition_rows="int(gift IS NULL)",
            )
            table.fold(batch_id, combined_df.select(*GIFT_KEY, "gift", *credit_columns))

    state_df = table.run(
        gift_stream.unionByName(recognition_stream, allowMissingColumns=True),
        process_batch,
        interval,
    )
    credited_df = state_df.filter("gift IS NOT NULL AND recognition_rows > 0")
    return credited_df.select(
        "session_no", "gift_no", "gift.*", "credit.*", "recognition_rows"
    ).drop("precedence")


def _merge_gift_versions(rows: DataFrame) -> DataFrame:
    aggregates = aliased_columns(
        gift="max(gift)", credit="min(credit)", recognition_rows="sum(recognition_rows)"
    )
    return rows.groupBy(*GIFT_KEY).agg(*aggregates)


def stream_channel_feed(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the channel feed to one row per gift, resolving conflicting records.

    A second table counts deliveries per distinct version, so duplicates are detected however late
    they arrive. The feed has no timestamp, so conflicts resolve to the version that sorts first.
    """
    warehouse = Warehouse(spark, settings.warehouse_dir)
    versions_table = warehouse.table("gift_channel_versions")
    channels_table = warehouse.table("gift_channels")
    feed_stream = Sources(spark, source_dir, settings).stream(
        "tx_data", files_per_batch
    )
    cleaned_columns = {column: blank_to_null(column) for column in CHANNEL_COLUMNS}
    version_key = [*GIFT_KEY, *CHANNEL_COLUMNS]

    def count_deliveries(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*version_key).agg(
            *aliased_columns(deliveries="sum(deliveries)")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(versions_table, batch_id):
            upsert(
                versions_table,
                count_deliveries(batch_df),
                version_key,
                partition_by_gift_number(spark),
                count_deliveries,
                batch_id,
            )
        versions_df = (
            read_matching_rows(versions_table, batch_df.select(*GIFT_KEY).distinct())
            if batch_id
            else versions_table.read()
        )
        upsert(
            channels_table,
            _resolve_gift_versions(versions_df),
            GIFT_KEY,
            partition_by_gift_number(spark),
            label=batch_id,
        )

    return run_stream(
        channels_table,
        feed_stream.select(
            *GIFT_KEY, *aliased_columns(**cleaned_columns, deliveries="1L")
        ),
        process_batch,
        interval,
    ).read()


def _resolve_gift_versions(versions: DataFrame) -> DataFrame:
    min_version_expr = (
        f"min_by(struct({', '.join(CHANNEL_COLUMNS)}), {sort_key(*CHANNEL_COLUMNS)})"
    )
    gifts_df = versions.groupBy(*GIFT_KEY).agg(
        *aliased_columns(
            lowest=min_version_expr, deliveries="sum(deliveries)", versions="count(*)"
        )
    )
    return gifts_df.select(
        "session_no", "gift_no", "lowest.*", "deliveries", "versions"
    )
