"""Fault injection that simulates executor loss for jobs running in a local session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_FAILURES = 150


@contextmanager
def losing_shuffle_outputs(
    spark: SparkSession, every: float = 0.25
) -> Iterator[set[int]]:
    """Unregister all shuffle outputs at ``every``-second intervals, up to ``MAX_FAILURES`` times.

    Tasks that fetch those outputs fail, and their upstream stages are retried. Yields a set that
    collects the IDs of retried stages. Fails on exit if it is empty, as recovery was not exercised.
    """
    map_output_tracker = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    )
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    retried_stage_ids = set()

    def inject_failures() -> None:
        failure_count = 0
        while failure_count < MAX_FAILURES and not stop_event.wait(every):
            if stages := [
                *filter(
                    None,
                    map(
                        status_tracker.getStageInfo, status_tracker.getActiveStageIds()
                    ),
                )
            ]:
                retried_stage_ids.update(
                    stage.stageId for stage in stages if stage.currentAttemptId
                )
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                failure_count += 1

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
    future.result()
    assert retried_stage_ids
