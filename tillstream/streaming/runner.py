"""Utilities for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.storage.files import SharedPath
from tillstream.streaming.sinks import Sink

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Defaults, applied only to keys that are not already set on the session.
_DEFAULT_CONF = {
    # Keep state on disk instead of the JVM heap, and checkpoint it incrementally.
    STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows before the shuffle so that a hot key does not overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Skip the sort before writing when the output has only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}
# On a mounted file system, Spark's default manager spawns several processes per checkpoint file.
_MOUNTED_FS_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
_QUERY_START_LOCK = threading.Lock()
_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class Trigger:
    """Trigger options for a streaming query."""

    options: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def back_to_back(cls) -> Trigger:
        """Start a micro-batch as soon as the previous one finishes and input is available."""
        return cls({"processingTime": "0 seconds"})

    @classmethod
    def every(cls, interval: str) -> Trigger:
        """Run one micro-batch per interval. If one overruns, the next starts immediately."""
        return cls({"processingTime": interval})

    @classmethod
    def available_now(cls) -> Trigger:
        """Process all available input, then stop. Intended for externally scheduled jobs."""
        return cls({"availableNow": True})

    @classmethod
    def continuous(cls, checkpoint_interval: str = "1 second") -> Trigger:
        """Use continuous processing. Requires a stateless query and a Kafka or rate source."""
        return cls({"continuous": checkpoint_interval})


@dataclass(frozen=True)
class Run:
    """Run configuration for a job. Restarting with the same ``checkpoint`` resumes the job.

    ``trigger`` overrides the job's default trigger. ``parallelism`` is the number of shuffle
    partitions; for stateful queries, Spark keeps the value from the first run. ``prefix`` is
    prepended to query names, which must be unique within a session. ``settings`` are Spark
    config defaults for the job's queries, applied only to keys not set on the session.
    """

    checkpoint: SharedPath
    trigger: Trigger | None = None
    parallelism: int | None = None
    prefix: str = ""
    settings: Mapping[str, str] = field(default_factory=dict)

    def home(self, query_name: str) -> SharedPath:
        """Return the directory for metadata that a query persists alongside Spark's own state."""
        return self.checkpoint / query_name / "job"

    def start(
        self,
        query_name: str,
        stream_df: DataFrame,
        sink: Sink,
        output_mode: str = "append",
        trigger: Trigger = Trigger.back_to_back(),
        required: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a named query with its own checkpoint location, in the given output mode.

        ``required`` holds Spark settings needed for correct results; they override the session's.
        """
        writer = (
            sink.attach(stream_df, self.home(query_name))
            .queryName(self.prefix + query_name)
            .outputMode(output_mode)
            .trigger(**(self.trigger or trigger).options)
            .option("checkpointLocation", str(self.checkpoint / query_name))
        )
        spark = stream_df.sparkSession
        # A query copies the session config on start, so the original values can then be restored.
        with _QUERY_START_LOCK, configured(
            spark, self._settings(spark) | dict(required or {})
        ):
            return writer.start()

    @staticmethod
    def start_all(*start_fns: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
        """Start a job's queries in order. If one fails to start, stop those already running."""
        queries = []
        with ExitStack() as cleanup_stack:
            for start_fn in start_fns:
                queries.append(start_fn())
                cleanup_stack.callback(queries[-1].stop)
            cleanup_stack.pop_all()
        return queries

    def start_chain(
        self,
        producer: Callable[[], StreamingQuery],
        consumer: Callable[[], StreamingQuery],
    ) -> list[StreamingQuery]:
        """Start a producer query, then a consumer query that reads its output."""

        def start_producer() -> StreamingQuery:
            query = producer()
            if self.trigger == Trigger.available_now():
                # The consumer only sees input available at its start, so wait for the producer.
                query.awaitTermination()
            return query

        return self.start_all(start_producer, consumer)

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        defaults = _DEFAULT_CONF | (
            _MOUNTED_FS_CONF if self.checkpoint.scheme == "file" else {}
        )
        defaults |= self.settings
        settings = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        if self.parallelism:
            settings[SHUFFLE_PARTITIONS_KEY] = str(self.parallelism)
        return settings


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def running(
    started: StreamingQuery | Sequence[StreamingQuery],
) -> Iterator[list[StreamingQuery]]:
    """Yield the started query or queries as a list, and stop them on exit."""
    queries = list(started) if isinstance(started, Sequence) else [started]
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_any_termination(
    queries: Sequence[StreamingQuery], stop_event: threading.Event | None = None
) -> StreamingQuery | None:
    """Wait for any of ``queries`` to terminate and return it, or raise its exception if it failed.

    Unlike ``spark.streams.awaitAnyTermination``, this ignores the session's other queries and
    returns ``None`` once ``stop_event`` is set.
    """
    while not (stop_event and stop_event.is_set()):
        for query in queries:
            if query.awaitTermination(_POLL_SECONDS):
                return query
    return None
