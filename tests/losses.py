"""Helpers that simulate executor loss in a local Spark session."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, session_options: Callable, job: Callable[[], DataFrame]
) -> None:
    """Assert that ``job`` returns the same rows as a normal run when shuffle output is lost while tasks are still queued."""

    def collect_sorted_rows() -> list[str]:
        rows = (
            [round(value, 9) if isinstance(value, float) else value for value in row]
            for row in job().collect()
        )
        return sorted(map(repr, rows))

    expected = collect_sorted_rows()
    n_partitions = str(2 * spark.sparkContext.defaultParallelism)
    session_options(
        {
            "spark.sql.shuffle.partitions": n_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    with losing_shuffles(spark) as affected_job_ids:
        actual = collect_sorted_rows()
    assert affected_job_ids and expected and actual == expected


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per job that reads a shuffle, and yield the affected job IDs.

    Running tasks keep the data they have already fetched, while later tasks read recomputed input.
    Any nondeterministic step therefore shows up as a difference in the result.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    affected_job_ids, stop_event = set(), Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            for job in filter(
                None,
                map(
                    status_tracker.getJobInfo,
                    set(status_tracker.getActiveJobsIds()) - affected_job_ids,
                ),
            ):
                final_stage = (
                    status_tracker.getStageInfo(max(job.stageIds))
                    if len(job.stageIds) > 1
                    else None
                )
                if final_stage and final_stage.numActiveTasks:
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )
                    affected_job_ids.add(job.jobId)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()
