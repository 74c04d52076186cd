"""Fault injection for the worst case: after a batch is written but before it is checkpointed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.storage.files import ManagedFolder, SharedPath
from tillstream.streaming.sinks import BatchId, BatchSink


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a query failure."""


class _FailAfterWrite(BatchSink):
    def __init__(self, sink: BatchSink):
        self.sink = sink
        self.failed = False

    def write(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        self.sink.write(rows, batch)
        self.failed = True
        raise InjectedFailure("failing on purpose before the batch's progress is saved")


@contextmanager
def failing_after_write(sink: BatchSink) -> Iterator[BatchSink]:
    """Wrap ``sink`` to fail its query after writing one batch, and suppress only that failure."""
    failing_sink = _FailAfterWrite(sink)
    try:
        yield failing_sink
    except StreamingQueryException:
        if not failing_sink.failed:
            raise
    if not failing_sink.failed:
        raise RuntimeError("the drill had no batch to fail")


@contextmanager
def unable_to_save(query: StreamingQuery, checkpoint: SharedPath) -> Iterator[None]:
    """Fail a running query after it writes the input added inside the ``with`` block.

    Works with any sink: a placeholder directory blocks the path of the next commit log entry in
    ``checkpoint`` until the query has failed.
    """
    query.processAllAvailable()
    commit_log_dir = checkpoint / "commits"
    next_batch_id = (
        max(map(int, commit_log_dir.names("{[0-9],[0-9]*[0-9]}")), default=-1) + 1
    )
    placeholder_dir = ManagedFolder(checkpoint, "obstacle")
    placeholder_dir.publish_as(commit_log_dir / str(next_batch_id))
    try:
        yield
        query.processAllAvailable()
    except StreamingQueryException as error:
        if not any(
            pattern in str(error)
            for pattern in (f"commits/{next_batch_id}", "STREAM_LOG_UPDATE")
        ):
            raise
    else:
        raise RuntimeError("the drill had no batch to fail")
    finally:
        placeholder_dir.remove()
