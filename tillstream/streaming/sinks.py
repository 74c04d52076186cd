"""Output sinks for streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillstream.storage.files import SharedPath

Transform = Callable[[DataFrame], DataFrame]

_LAYOUT_FILE = "_layout.json"


class BatchId(NamedTuple):
    """A micro-batch identifier that is stable across retries."""

    writer: str
    number: int


class Sink(Protocol):
    def attach(
        self, stream_df: DataFrame, metadata_dir: SharedPath
    ) -> DataStreamWriter:
        """Return a stream writer for this sink. ``metadata_dir`` has the checkpoint's lifetime."""


class FileSink:
    """Appends to a directory exactly once, using Spark's built-in file sink."""

    def __init__(
        self,
        path: SharedPath,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.path = path
        self.format = format
        self.partition_by = list(partition_by)

    @classmethod
    def at(cls, path: SharedPath) -> FileSink:
        """Open the existing sink at ``path`` from its stored layout."""
        layout = _read_layout(path)
        return cls(path, layout["format"], layout["partition_by"])

    def attach(
        self, stream_df: DataFrame, metadata_dir: SharedPath
    ) -> DataStreamWriter:
        layout = {"format": self.format, "partition_by": self.partition_by}
        (self.path / _LAYOUT_FILE).remember(
            lambda: layout | {"schema": stream_df.schema.jsonValue()}
        )
        writer = stream_df.writeStream.format(self.format).option(
            "path", str(self.path)
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def read(self) -> DataFrame:
        """Read the committed rows using the schema they were written with."""
        schema = StructType.fromJson(_read_layout(self.path)["schema"])
        df = self.path.spark.read.load(str(self.path), self.format, schema)
        # Restore the column order, since Spark moves partition columns to the end.
        return df.select(schema.names) if self.partition_by else df


class BatchSink:
    """A sink that receives each micro-batch as a static DataFrame through ``foreachBatch``."""

    def write(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        raise NotImplementedError

    def holds(self, batch: BatchId) -> bool:
        """Return whether a previous attempt has already fully written this batch."""
        return False

    def attach(
        self, stream_df: DataFrame, metadata_dir: SharedPath
    ) -> DataStreamWriter:
        writer_id = (metadata_dir / "writer.json").remember(lambda: uuid.uuid4().hex)

        def process_batch(rows: DataFrame, batch_number: int) -> None:
            batch = BatchId(writer_id, batch_number)
            if self.holds(batch):
                # Stateful operators commit their state only when their output is consumed.
                rows.write.format("noop").mode("append").save()
            else:
                with _enable_adaptive_execution(rows):
                    self.write(rows, batch)

        return stream_df.writeStream.foreachBatch(process_batch)


class FormatSink(BatchSink):
    """A sink specified by Spark format name, such as ``console``, ``memory`` or ``noop``."""

    def __init__(self, format: str, **options: object):
        self.format = format
        self.options = options

    def attach(
        self, stream_df: DataFrame, metadata_dir: SharedPath
    ) -> DataStreamWriter:
        return stream_df.writeStream.format(self.format).options(**self.options)

    def write(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        rows.write.save(format=self.format, mode="append", **self.options)


class FanoutSink(BatchSink):
    """Reads each batch once and writes it to multiple sinks, each with its own transform."""

    def __init__(self, *branches: tuple[Transform, BatchSink]):
        self.branches = branches

    def holds(self, batch: BatchId) -> bool:
        return all(sink.holds(batch) for _, sink in self.branches)

    def write(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        with cached(rows) if len(self.branches) > 1 else nullcontext():
            for transform, sink in self.branches:
                sink.write(transform(rows), batch)


class MultiTableSink(BatchSink):
    """Runs a ``step`` that writes to multiple tables, ending with ``last``.

    Table writes are idempotent per batch, so the step can be retried after a failure. Any tables
    it also reads should be written last, so that a retry sees the same data as the first attempt.
    """

    def __init__(
        self, step: Callable[[DataFrame, BatchId | None], None], last: BatchSink
    ):
        self.step = step
        self.last = last

    def holds(self, batch: BatchId) -> bool:
        return self.last.holds(batch)

    def write(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        self.step(rows, batch)


def make_cached_transform_sink(
    transform: Transform, output_sink: BatchSink
) -> BatchSink:
    """Create a sink that caches each batch for repeated reads and writes ``transform``'s result."""

    def write_batch(rows: DataFrame, batch: BatchId | None) -> None:
        with cached(rows):
            # Materialize the cache so that plan branches don't access the state store concurrently.
            rows.count()
            output_sink.write(transform(rows), batch)

    return MultiTableSink(write_batch, last=output_sink)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _enable_adaptive_execution(rows: DataFrame) -> Iterator[None]:
    """Temporarily enable AQE, which stateful queries disable, so Spark can split skewed joins."""
    conf = rows.sparkSession.conf
    key = "spark.sql.adaptive.enabled"
    previous_value = conf.get(key)
    conf.set(key, True)
    try:
        yield
    finally:
        conf.set(key, previous_value)


def _read_layout(path: SharedPath) -> dict:
    if not (path / _LAYOUT_FILE).exists():
        raise FileNotFoundError(f"nothing has been written to {path}")
    return (path / _LAYOUT_FILE).read_json()
