"""Helpers for writing streams to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthledger.functions.expressions import literal
from hearthledger.plans.giving_model import ASSIGNMENT_TABLE, PERSON_TABLE, GivingModel
from hearthledger.settings import Settings
from hearthledger.sources.extracts import Sources
from hearthledger.sources.scratch import staged_briefly
from hearthledger.sources.warehouse import StoredTable

_PEOPLE_SOURCES = ("crm_personal_data", "crm_relationships")
_GIFT_SOURCES = ("gift_recognition", "gift_designations")


def run_stream(
    table: StoredTable,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StoredTable:
    """Call ``process_batch`` with each micro-batch and its ID until the query terminates.

    The checkpoint is stored under the table's location, so later runs with the same table resume from it.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{table.location}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        # No input yet. Process an empty batch, numbered before batch 0, so readers get an empty table.
        process_batch(table.spark.createDataFrame([], stream.schema), -1)
    return table


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether a micro-batch has yet to be committed to a table labelled with batch IDs.

    On restart, Spark replays the last batch, which may already have been committed to the table.
    """
    last_batch_id = table.label()
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.location} holds batch {last_batch_id}, but its stream is only at {batch_id}"
        )
    return last_batch_id != batch_id


class MergeOnReadTable(NamedTuple):
    """A keyed table, stored as a change log, that holds all of a stream's state.

    Each micro-batch appends one row per key in the batch, regardless of table size. Rows with the same
    key are merged on read and during periodic compaction. ``combine`` must return one row per key,
    be independent of row order, and accept its own output.
    """

    changes: StoredTable
    combine: Callable[[DataFrame], DataFrame]

    def fold(self, batch_id: int, batch_df: DataFrame) -> None:
        """Aggregate and append a micro-batch, skipping it if already committed."""
        if is_batch_pending(self.changes, batch_id):
            self.changes.append(self.combine(batch_df), batch_id).compact(self.combine)

    def read(self) -> DataFrame:
        changes_df = self.changes.read()
        return (
            changes_df if len(self.changes.folders()) == 1 else self.combine(changes_df)
        )

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        interval: str | None,
    ) -> DataFrame:
        """Run ``stream`` through ``process_batch`` and return the merged table once the query terminates."""
        run_stream(self.changes, stream, process_batch, interval)
        return self.read()


@contextmanager
def model_of_people(
    named: DataFrame, sources: Sources, settings: Settings
) -> Iterator[GivingModel]:
    """Yield a model that derives household keys only for people whose ``emplid`` appears in ``named``.

    The IDs are staged so that Spark has accurate size statistics and broadcasts them to the person table scans.
    """
    with staged_briefly(
        named.select("emplid").distinct(), sources.spark
    ) as person_ids_df:
        filtered_sources = {
            name: sources[name].join(person_ids_df, "emplid", "left_semi")
            for name in _PEOPLE_SOURCES
        }
        model = GivingModel(
            sources.replacing(**filtered_sources),
            settings,
            [PERSON_TABLE, ASSIGNMENT_TABLE],
            any_date=True,
        )
        if model.has_stored(PERSON_TABLE):
            model.people = model.people.join(person_ids_df, "emplid", "left_semi")
        yield model


@contextmanager
def model_of_batch(
    gifts: DataFrame, source_dir: str, settings: Settings
) -> Iterator[GivingModel]:
    """Yield a model over one micro-batch of gifts and the current matching rows of the other sources.

    Recognition and designation rows are stored in entry order, so filtering on the batch's session range
    lets scans skip most historical data. Only rows from the batch's sessions are shuffled.
    """
    sources = Sources(gifts.sparkSession, source_dir, settings)
    with staged_briefly(
        gifts.select("session_no").distinct(), sources.spark
    ) as sessions_df:
        min_session, max_session = sessions_df.selectExpr(
            "min(session_no)", "max(session_no)"
        ).first()
        range_filter = (
            f"session_no BETWEEN {literal(min_session)} AND {literal(max_session)}"
        )
        filtered_sources = {
            name: sources[name]
            .filter(range_filter)
            .join(sessions_df, "session_no", "left_semi")
            for name in _GIFT_SOURCES
        }
        with model_of_people(
            filtered_sources["gift_recognition"],
            sources.replacing(gift_details=gifts, **filtered_sources),
            settings,
        ) as model:
            yield model
