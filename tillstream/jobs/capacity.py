"""Load testing to find a job's maximum sustainable throughput on this cluster."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tillstream.functions.clock import floor_div
from tillstream.operators.flatten import SALES_ITEM_COLUMNS, topic_items
from tillstream.operators.loyalty import notifications
from tillstream.operators.ranking import with_row_number
from tillstream.sources.rate import read_rate_stream
from tillstream.sources.topics import FolderTopic
from tillstream.storage.files import ManagedFolder, SharedPath
from tillstream.storage.tables import AppendTable
from tillstream.storage.workspace import Workspace
from tillstream.streaming.runner import Run, running
from tillstream.streaming.sinks import BatchId, BatchSink, FanoutSink

# Factory for the job under test: takes an output folder and returns a sink for record batches.
Job = Callable[[SharedPath], BatchSink]

# The search scales the rate by this factor until it overshoots, then bisects.
_STRIDE = 4
_RECORDS_PER_BLOCK = 200_000


class Trial(NamedTuple):
    """Result of one trial. ``sustained`` is true if no record exceeded the latency limit."""

    offered_per_second: int
    records: int
    batches: int
    busy_seconds: float
    worst_delay_seconds: float
    sustained: bool


def notify_and_flatten(outputs: SharedPath) -> BatchSink:
    return FanoutSink(
        (notifications, FolderTopic(outputs / "notifications")),
        (
            lambda records: topic_items(records, SALES_ITEM_COLUMNS),
            AppendTable(outputs / "items"),
        ),
    )


def load_test(
    records: DataFrame,
    workspace: Workspace,
    rates: Sequence[int] = (),
    seconds: int = 60,
    max_delay: float = 10.0,
    job: Job = notify_and_flatten,
) -> DataFrame:
    """Replay a stored topic into a job, paced by Spark's rate source; return one row per trial.

    A trial sends ``seconds`` worth of records, cycling through the topic as needed, and fails once
    a record's latency exceeds ``max_delay`` seconds. Without ``rates``, a search starts from the
    throughput of one full pass over the topic and ends when the sustained and failed rates converge.
    """
    pool = _RecordPool(records, workspace)
    if not pool.total:
        return records.sparkSession.createDataFrame(
            [Trial(0, 0, 0, 0.0, 0.0, True)]
        ).limit(0)
    start_time = time.monotonic()
    job(workspace.scratch / "warm-up").write(records)
    initial_rate = math.ceil(pool.total / (time.monotonic() - start_time))

    def run_trial(rate: int) -> Trial:
        outputs = ManagedFolder(workspace.scratch, "trial")
        load_driver = _LoadDriver(pool, job(outputs), rate * seconds, max_delay)
        ticks_df = read_rate_stream(
            workspace.spark, rate, workspace.spark.sparkContext.defaultParallelism
        )
        with running(Run(outputs).start(outputs.name, ticks_df, load_driver)) as (
            query,
        ):
            while not load_driver.is_over():
                if query.awaitTermination(0.05):
                    raise RuntimeError(
                        "the load test was stopped in the middle of a trial"
                    )
        outputs.remove()
        return load_driver.so_far._replace(offered_per_second=rate)

    trials = (
        map(run_trial, rates) if rates else search_max_rate(run_trial, initial_rate)
    )
    return records.sparkSession.createDataFrame(list(trials))


def search_max_rate(
    run_trial: Callable[[int], Trial], rate: int, max_ratio: float = 2.0
) -> Iterator[Trial]:
    """Yield trials until the lowest failed rate is within ``max_ratio`` of the highest sustained."""
    max_sustained, min_failed = 0, math.inf
    while min_failed > max(max_ratio * max_sustained, max_sustained + 1):
        yield (trial := run_trial(rate))
        max_sustained, min_failed = (
            (rate, min_failed) if trial.sustained else (max_sustained, rate)
        )
        if min_failed == math.inf:
            rate = max_sustained * _STRIDE
        else:
            rate = max(
                math.isqrt(max_sustained * min_failed),
                min_failed // _STRIDE,
                max_sustained + 1,
            )


class _RecordPool:
    """Numbered records, partitioned by block so each batch reads only the partitions it needs."""

    def __init__(self, records: DataFrame, workspace: Workspace):
        block = floor_div(col("row_no"), _RECORDS_PER_BLOCK)
        self._rows = workspace.stage(
            with_row_number(records, [], workspace).withColumn("block", block),
            partition_by=["block"],
        )
        self.total = self._rows.count()

    def for_ticks(self, ticks_df: DataFrame, first_tick: int, count: int) -> DataFrame:
        """Return one record for each of ``count`` consecutive ticks starting at ``first_tick``."""
        block_start = col("block") * _RECORDS_PER_BLOCK
        ahead, behind = (
            pmod(offset, lit(self.total))
            for offset in (block_start - first_tick, first_tick - block_start)
        )
        pruned_df = self._rows.filter((ahead < count) | (behind < _RECORDS_PER_BLOCK))
        row_numbers_df = ticks_df.select((col("value") % self.total).alias("row_no"))
        return row_numbers_df.join(pruned_df, "row_no").drop("row_no", "block")


class _LoadDriver(BatchSink):
    """Sink that maps each rate-source batch to records, runs the job on them and times it."""

    def __init__(
        self, pool: _RecordPool, job: BatchSink, records: int, max_delay: float
    ):
        self.supply = pool
        self.job = job
        self.records = records
        self.max_delay = max_delay
        self.so_far = Trial(0, 0, 0, 0.0, 0.0, True)

    def write(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        if self.is_over():
            return
        start_time = time.time()
        ticks_df = df.filter(col("value") < self.records)
        previous = self.so_far
        count, earliest_tick_time = ticks_df.agg(
            F.count("*"), F.min("timestamp").cast("double")
        ).first()
        if count:
            self.job.write(
                self.supply.for_ticks(ticks_df, previous.records, count), batch_id
            )
            end_time = time.time()
            self.so_far = previous._replace(
                records=previous.records + count,
                batches=previous.batches + 1,
                busy_seconds=previous.busy_seconds + end_time - start_time,
                worst_delay_seconds=max(
                    previous.worst_delay_seconds, end_time - earliest_tick_time
                ),
                sustained=end_time - earliest_tick_time <= self.max_delay,
            )

    def is_over(self) -> bool:
        return self.so_far.records >= self.records or not self.so_far.sustained
