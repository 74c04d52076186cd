"""Replay stored feeds through a streaming job, for backfills and result validation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    size,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import DAY, micros, slot
from tillstream.sources.feeds import (
    get_arrival_column,
    get_feed_path,
    read_feed_stream,
    read_feed,
)
from tillstream.sources.landing import ManagedLandingFolder
from tillstream.sources.topics import FolderTopic
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import KeyedTable, SnapshotTable
from tillstream.storage.workspace import Workspace
from tillstream.streaming.runner import SHUFFLE_PARTITIONS_KEY, Run, Trigger, running
from tillstream.streaming.sinks import FileSink
from tillstream.streaming.watermarks import with_end_marker, close

# Session config keys: target Parquet bytes per batch and minimum number of batches.
BATCH_BYTES_KEY = "spark.tillstream.replay.batchBytes"
MIN_BATCHES_KEY = "spark.tillstream.replay.minBatches"

# All files are available up front in a replay, so batches are much larger than in a live job.
FILES_PER_BATCH = 10_000

_BATCH_BYTES_PER_CORE = 256 << 20
# Minimum bytes per state partition per batch; below this, state store overhead dominates.
_MIN_PARTITION_BYTES = 1 << 20
_DEFAULT_PARTITION_BYTES = 64 << 20

_EPHEMERAL_QUERY_CONF = {
    # Artifact isolation gives each query its own class loader, forcing all code to be recompiled.
    "spark.sql.artifact.isolation.enabled": "false",
    # The checkpoint is temporary and its metrics are not monitored, so disable checksum files
    # and state row counting, which costs a read for every write.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Job = Callable[..., StreamingQuery | Sequence[StreamingQuery]]


class Replay(Workspace):
    """Exposes the feeds in ``data_dir`` as streams and runs jobs over them to completion.

    A feed is streamed in place if its order doesn't matter. Otherwise it is first partitioned
    into slices by arrival time, and the slices are released to the stream one at a time.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self.data_dir = data_dir
        self._cores = spark.sparkContext.defaultParallelism
        self._batch_bytes = int(spark.conf.get(BATCH_BYTES_KEY, "0"))
        self._batch_bytes = self._batch_bytes or self._cores * _BATCH_BYTES_PER_CORE
        self._min_batches = int(spark.conf.get(MIN_BATCHES_KEY, "1"))
        self._expected_bytes = 0.0
        self._checkpoint = self.scratch / "checkpoint"
        self._parallelism = None
        self._waiting: dict[int, list[tuple[SharedPath, SharedPath]]] = {}
        self._end_signals: list[SharedPath] = []

    def table(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, name)

    def batches(self, name: str) -> int:
        """Return the number of batches to split a feed into, based on its size."""
        size_bytes = get_feed_path(self.spark, self.data_dir, name).size()
        return max(self._min_batches, math.ceil(size_bytes / self._batch_bytes))

    def stream(
        self,
        name: str,
        *columns: str,
        ordered: bool = False,
        closing: bool = False,
        cut: Column | None = None,
        least_slices: int = 1,
    ) -> DataFrame:
        """Read a feed as a stream, optionally selecting ``columns``.

        ``ordered`` preserves arrival order across batches. ``closing`` also emits an end-of-input
        marker, which closes all windows. ``cut`` explicitly assigns each row a slice number. If
        it produces fewer than ``least_slices`` slices, empty ones are appended.
        """
        path = get_feed_path(self.spark, self.data_dir, name)
        num_batches = self.batches(name)
        columns = columns or ("*",)
        if cut is None and (ordered or closing or self._min_batches > 1):
            cut = assign_quantile_buckets(
                self.table(name), unix_micros(get_arrival_column(name)), num_batches
            )
        if cut is None:
            stream_df = read_feed_stream(
                path, name, maxBytesPerTrigger=self._batch_bytes
            ).select(*columns)
        else:
            sliced_df = self.table(name).select(*columns, cut.alias("slice"))
            stream_df, num_batches = self._sliced(name, sliced_df, least_slices)
        self._expected_bytes += path.size() / num_batches
        if closing:
            self._end_signals.append(self.scratch / f"{name}-end")
            stream_df = with_end_marker(stream_df, self._end_signals[-1])
        return stream_df

    def subscribe(self, topic: FolderTopic) -> DataFrame:
        """Stream a topic this replay populated from its earliest offset, at the target batch size."""
        return topic.subscribe(
            self.scratch, "earliest", maxBytesPerTrigger=self._batch_bytes
        )

    def landed(self) -> ManagedLandingFolder:
        """Write the stored invoice files to a new landing folder and return it."""
        landing = ManagedLandingFolder(self.scratch)
        landing.land(self.table("invoice_files"))
        return landing

    def run(self, trigger: Trigger | None = None) -> Run:
        """Build the run config for a job on this replay's streams. All runs share a checkpoint."""
        default_partitions = max(
            self._cores, math.ceil(self._expected_bytes / _DEFAULT_PARTITION_BYTES)
        )
        max_partitions = int(
            self.spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) or default_partitions
        )
        size_based_limit = (
            math.ceil(self._expected_bytes / _MIN_PARTITION_BYTES) or max_partitions
        )
        return Run(
            self._checkpoint,
            trigger,
            parallelism=self._parallelism or min(max_partitions, size_based_limit),
            prefix=f"{self.root.name}-",
            settings=_EPHEMERAL_QUERY_CONF,
        )

    def move_to(self, checkpoint: str, parallelism: int) -> None:
        """Set the checkpoint and number of state partitions for subsequent jobs."""
        self._checkpoint, self._parallelism = self.scratch / checkpoint, parallelism

    def slices(self, until: float = math.inf) -> Iterator[int]:
        """Release the next slice of every feed and yield its number, stopping before ``until``."""
        for slice_id in sorted(
            slice_id for slice_id in self._waiting if slice_id < until
        ):
            for source, target in self._waiting.pop(slice_id):
                source.rename(target)
            yield slice_id

    def catch_up(self, job: Job, *args: object, **settings: object) -> None:
        """Run ``job(*args, run=...)`` until all currently available input is processed."""
        with running(
            job(*args, run=self.run(Trigger.available_now()), **settings)
        ) as queries:
            for query in queries:
                query.awaitTermination()

    def play(
        self, job: Job, *args: object, until: float = math.inf, **settings: object
    ) -> None:
        """Run ``job(*args, run=...)`` over the remaining input, stopping before slice ``until``."""
        if sum(slice_id < until for slice_id in self._waiting) <= 1:
            next(self.slices(until), None)
            self._close_inputs()
            self.catch_up(job, *args, **settings)
            return
        with running(
            job(*args, run=self.run(Trigger.back_to_back()), **settings)
        ) as queries:
            for _ in self.slices(until):
                _drain(queries)
            self._close_inputs()
            _drain(queries)

    def appended(self, df: DataFrame) -> DataFrame:
        """Run a query in append mode into a file sink and return its output."""
        return self._played(df, FileSink(self.output("rows")), "append")

    def updated(self, df: DataFrame, *keys: str) -> DataFrame:
        """Run an aggregation in update mode into a keyed table and return its contents."""
        return self._played(df, KeyedTable(self.output("rows"), keys), "update")

    def completed(self, df: DataFrame) -> DataFrame:
        """Run an aggregation in complete mode and return its final snapshot."""
        return self._played(df, SnapshotTable(self.output("rows")), "complete")

    def _played(self, df: DataFrame, sink, output_mode: str) -> DataFrame:
        self.play(lambda run: run.start(output_mode, df, sink, output_mode))
        return sink.read()

    def _sliced(
        self, name: str, df: DataFrame, min_slices: int
    ) -> tuple[DataFrame, int]:
        staging_dir = self.scratch / f"{name}-slices"
        input_dir = (self.scratch / name).mkdirs()
        df.write.partitionBy("slice").parquet(str(staging_dir))
        slice_ids = sorted(
            int(partition_name.removeprefix("slice="))
            for partition_name in staging_dir.names("slice=*")
        )
        # Pad with empty slices so even an empty feed triggers a batch and the job creates its outputs.
        while len(slice_ids) < min_slices:
            slice_ids.append(slice_ids[-1] + 1 if slice_ids else 0)
            df.drop("slice").limit(0).write.parquet(
                str(staging_dir / f"slice={slice_ids[-1]}")
            )
        for slice_id in slice_ids:
            partition_name = f"slice={slice_id}"
            self._waiting.setdefault(slice_id, []).append(
                (staging_dir / partition_name, input_dir / partition_name)
            )
        reader = self.spark.readStream.schema(df.drop("slice").schema)
        return reader.parquet(str(input_dir), recursiveFileLookup=True), len(slice_ids)

    def _close_inputs(self) -> None:
        while self._end_signals and not self._waiting:
            close(self._end_signals.pop())


def assign_quantile_buckets(
    df: DataFrame, sort_key: Column, num_buckets: int
) -> Column:
    """Return a zero-based bucket index from approximate quantiles of the numeric ``sort_key``."""
    if num_buckets == 1:
        return lit(0)
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    (bounds,) = df.agg(
        percentile_approx(sort_key, quantiles, 100 * num_buckets)
    ).first()
    return size(F.filter(lit(bounds or [0]), lambda bound: bound < sort_key))


def is_in_last_week(df: DataFrame, time_column: str) -> Column:
    """Return whether ``time_column`` falls in the seven UTC days ending on the last day in ``df``."""
    (last_day,) = df.agg(slot(F.max(time_column), DAY)).fillna(0).first()
    return col(time_column) >= timestamp_micros(lit((last_day - 6) * micros(DAY)))


def _drain(queries: Sequence[StreamingQuery]) -> None:
    # Drain downstream queries twice: one may have polled just before its upstream query wrote.
    for query in [*queries, *queries[1:]]:
        query.processAllAvailable()
