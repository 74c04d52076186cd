"""Publish archived records to a topic, with backpressure based on the consumer's latency."""

import math
import time
from collections import deque
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.topics import FolderTopic, select_stored_columns
from tillstream.storage.files import ManagedFolder
from tillstream.storage.workspace import Workspace
from tillstream.streaming.sinks import BatchId, BatchSink, MultiTableSink

# Spark runs an extra listing job for batches of more than 32 files, and some blocks have two files.
MAX_BLOCKS = 24
# Target this fraction of the maximum latency, leaving headroom for occasional slow batches.
_HEADROOM = 0.8


class RateController:
    """Adjusts ``blocks`` per append using additive increase, multiplicative decrease (AIMD).

    If per-batch overhead alone uses up ``max_delay``, smaller appends do not help, so the latency
    target is set just above the lowest latency observed instead.
    """

    def __init__(self, max_delay: float):
        self.max_delay = max_delay
        self.blocks = 1
        self._quickest = math.inf

    def answered_in(self, latency: float) -> None:
        self._quickest = min(self._quickest, latency)
        if latency < max(self.max_delay * _HEADROOM, self._quickest / _HEADROOM):
            self.blocks = min(self.blocks + 1, MAX_BLOCKS)
        else:
            self.blocks = max(self.blocks * 3 // 4, 1)


class BlockProducer:
    """Publishes ``records`` to a dedicated ``topic``, ordered by their ``block`` column.

    A single Spark job stages all blocks up front, so each append only has to move files.
    """

    def __init__(self, records: DataFrame, workspace: Workspace):
        self.topic = FolderTopic(ManagedFolder(workspace.scratch, "topic"))
        self._staged = ManagedFolder(workspace.scratch, "blocks")
        df = select_stored_columns(records, "block")
        df.write.partitionBy("block").parquet(str(self._staged), mode="append")
        self._schema = df.drop("block").schema
        partition_names = self._staged.names("block=*")
        self._waiting = deque(
            sorted(int(name.removeprefix("block=")) for name in partition_names)
        )
        self._answered: deque[ManagedFolder] = deque()

    def expiring(self, sink: BatchSink) -> BatchSink:
        """Wrap ``sink`` to also delete processed appends, which keeps the topic small.

        Cleanup runs inside a batch because a query fails if a folder is deleted during listing.
        """

        def write_and_clean_up(df: DataFrame, batch: BatchId | None) -> None:
            sink.write(df, batch)
            while self._answered:
                self._answered.popleft().remove()

        return MultiTableSink(write_and_clean_up, last=sink)

    def feed(
        self, query: StreamingQuery, rate_controller: RateController
    ) -> Iterator[tuple[int, float]]:
        """Append all blocks, yielding each block number and ``query``'s latency in seconds."""
        while self._waiting:
            blocks = [
                self._waiting.popleft()
                for _ in range(min(rate_controller.blocks, len(self._waiting)))
            ]
            append_dir = self._gathered(blocks)
            start_time = time.monotonic()
            self.topic.adopt(append_dir, self._schema)
            query.processAllAvailable()
            latency = time.monotonic() - start_time
            self._answered.append(append_dir)
            rate_controller.answered_in(latency)
            yield from ((block, latency) for block in blocks)

    def _gathered(self, blocks: Sequence[int]) -> ManagedFolder:
        append_dir = ManagedFolder(self._staged, "append")
        for block in blocks:
            block_dir = self._staged / f"block={block}"
            for name in block_dir.names("part-*"):
                (block_dir / name).rename(append_dir / f"{block}-{name}")
        return append_dir
