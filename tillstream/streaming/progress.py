"""Per-batch progress logging for streaming queries."""

import logging
import threading
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

logger = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs each batch's row count, duration and state size, and warns when late rows are dropped.

    On-time rows never fall behind the watermark if the input is in arrival order. The warning
    therefore indicates incomplete results, except for finalized hourly windows, which drop late
    rows by design.
    """

    def __init__(self) -> None:
        self._running: set[str] = set()
        self._changed = threading.Condition()

    def flush(self, queries: Sequence[StreamingQuery], timeout: float = 10.0) -> None:
        """Wait for the final events of stopped queries, which Spark delivers asynchronously."""
        run_ids = {query.runId for query in queries}
        with self._changed:
            self._changed.wait_for(lambda: run_ids.isdisjoint(self._running), timeout)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        with self._changed:
            self._running.add(str(event.runId))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(str(event.runId))
            self._changed.notify_all()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        logger.info(
            "%s batch %d: %d rows in %.1f s, %d rows of state",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration / 1000,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
        )
        if any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            logger.warning(
                "%s batch %d dropped rows that came too late",
                progress.name,
                progress.batchId,
            )
