"""Topics: replayable logs of keyed records, backed by Kafka or a folder.

Both backends are read with the columns of ``RECORD_SCHEMA`` and written from rows with ``key``,
``value`` and optional ``headers`` columns, so jobs can use them interchangeably.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    map_from_entries,
    max_by,
    struct,
    substring_index,
    try_element_at,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    StructField,
    StructType,
    TimestampType,
)

from tillstream.operators.ranking import with_row_number
from tillstream.schemas import INT, LONG, STRING, record
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import AppendTable, Commit
from tillstream.storage.workspace import Workspace
from tillstream.streaming.sinks import BatchId, BatchSink

RECORD_SCHEMA = record(
    partition_id=LONG,
    msg_offset=LONG,
    appended_at=TimestampType(),
    timestamp_type=INT,
    topic=STRING,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
HEADERS_TYPE = ArrayType(record(key=STRING, value=BinaryType()))
POSITION_COLUMNS = ["partition_id", "msg_offset"]
ARRIVAL_ORDER_COLUMNS = ["appended_at", *POSITION_COLUMNS]

StartingOffsets = Literal["earliest", "latest"]

LOG_APPEND_TIME = 1
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def headers(**values: Column) -> Column:
    """Build a ``headers`` column from the given values, encoded as strings."""
    entries = [
        struct(lit(name), value.cast("string")) for name, value in values.items()
    ]
    return array(*entries).cast(HEADERS_TYPE).alias("headers")


def get_header(name: str) -> Column:
    return try_element_at(map_from_entries("headers"), lit(name)).cast("string")


def build_source_headers() -> Column:
    """Build a ``source`` header containing the input record's ``<partition>:<offset>``."""
    return headers(source=concat_ws(":", *POSITION_COLUMNS))


def origin() -> list[Column]:
    """Parse the source partition and offset from the header set by ``build_source_headers``."""
    parts = [substring_index(get_header("source"), ":", count) for count in (1, -1)]
    return [
        part.try_cast(LONG).alias(name) for part, name in zip(parts, POSITION_COLUMNS)
    ]


def decode_key() -> Column:
    return col("msg_key").cast("string").alias("key")


def decode_value() -> Column:
    return col("msg_value").cast("string").alias("value")


def get_latest_per_key(records: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest record per ``msg_key`` and ``group_columns`` by arrival order (compaction)."""
    latest_record = max_by(struct(*records.columns), struct(*ARRIVAL_ORDER_COLUMNS))
    return (
        records.groupBy("msg_key", *group_columns)
        .agg(latest_record.alias("last"))
        .select("last.*")
    )


def last_offsets(records: DataFrame) -> dict[int, int]:
    """Return the maximum offset of each partition."""
    return dict(records.groupBy("partition_id").agg(F.max("msg_offset")).collect())


def select_stored_columns(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns that a folder topic stores, followed by ``extra_columns``."""
    return records.selectExpr(
        *RECORD_SCHEMA.names, _build_headers_expr(records), *extra_columns
    )


class FolderTopic(AppendTable):
    """A brokerless topic stored as Parquet files, with one atomic append per batch.

    Each write task maps to a partition, so appends need no shuffle and hot keys cause no skew.
    Offsets and ``appended_at`` increase across appends, but offsets are not contiguous. Unless
    ``idempotent`` is set, a retried batch is appended again, as it would be with Kafka.
    """

    def __init__(self, path: SharedPath, idempotent: bool = True):
        super().__init__(path)
        self.idempotent = idempotent
        self._ends: tuple[int, dict[int, int]] = (0, {})

    def subscribe(
        self,
        metadata_dir: SharedPath,
        start: StartingOffsets = "latest",
        **options: object,
    ) -> DataFrame:
        """Stream the topic. ``start`` applies only the first time ``metadata_dir`` is used."""
        if start not in ("earliest", "latest"):
            raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
        skipped_commits = (metadata_dir / f"{self.path.name}-start.json").remember(
            lambda: self.head().number if start == "latest" else 0
        )
        schema = StructType(
            [*RECORD_SCHEMA.fields, StructField("headers", HEADERS_TYPE)]
        )
        return self.read_stream(schema, skipped_commits, **options)

    def end_offset(self) -> int:
        """Return the exclusive end offset. All future records will be at or above it."""
        return (self.head().number + 1) << _ROW_BITS

    def last_offsets(self) -> dict[int, int]:
        """Return the maximum offset of each partition. Subsequent calls scan only new commits."""
        head, (last_scanned_commit, max_offsets) = self.head(), self._ends
        if head.number > last_scanned_commit:
            max_offsets = dict(max_offsets)
            new_records = self._scan(
                head, range(last_scanned_commit + 1, head.number + 1)
            )
            for partition, offset in last_offsets(new_records).items():
                max_offsets[partition] = max(offset, max_offsets.get(partition, offset))
            self._ends = head.number, max_offsets
        return max_offsets

    def write_in_order(
        self, df: DataFrame, order: Sequence[str], batch: BatchId | None
    ) -> None:
        """Append rows to the partition in their ``partition`` column, with offsets in ``order``.

        Offsets come from a distributed sort, so multiple tasks can write to each partition.
        """
        with Workspace(df.sparkSession) as workspace:
            self.write(with_row_number(df, order, workspace), batch)

    def write(
        self, df: DataFrame, batch: BatchId | None = None, note: dict | None = None
    ) -> None:
        super().write(df, batch if self.idempotent else None, note)

    def restore(self, records: DataFrame) -> None:
        """Append archived records, preserving their partitions, offsets and timestamps."""
        AppendTable(self.path).write(select_stored_columns(records))

    def _next_content(
        self, df: DataFrame, head: Commit, timestamp_micros: int
    ) -> DataFrame:
        base_offset = (head.number + 1) << _ROW_BITS
        partition_expr = "spark_partition_id()"
        row_index_expr = "monotonically_increasing_id()"
        if "row_no" in df.columns:
            partition_expr = "partition"
            row_index_expr = "row_no"
        return df.withColumn("topic", lit(self.path.name)).selectExpr(
            f"bigint({partition_expr}) AS partition_id",
            f"{base_offset} + {row_index_expr} % {1 << _ROW_BITS} AS msg_offset",
            f"timestamp_micros({timestamp_micros}) AS appended_at",
            f"{LOG_APPEND_TIME} AS timestamp_type",
            "topic",
            "binary(key) AS msg_key",
            "binary(value) AS msg_value",
            _build_headers_expr(df),
        )


class KafkaTopic(BatchSink):
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector, which receives ``options``."""

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, name: str, **options: object
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def subscribe(
        self,
        metadata_dir: SharedPath,
        start: StartingOffsets = "latest",
        **options: object,
    ) -> DataFrame:
        """Stream the topic. The connector applies ``start`` only to new checkpoints."""
        subscription = {
            "subscribe": self.name,
            "startingOffsets": start,
            "includeHeaders": True,
        }
        reader = self.spark.readStream.options(**self.options | subscription | options)
        return reader.load(format="kafka").select(
            col("partition").cast(LONG).alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("appended_at"),
            col("timestampType").alias("timestamp_type"),
            "topic",
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            "headers",
        )

    def attach(self, stream: DataFrame, metadata_dir: SharedPath) -> DataStreamWriter:
        return stream.writeStream.format("kafka").options(
            topic=self.name, **self.options
        )

    def write(self, df: DataFrame, batch: BatchId | None = None) -> None:
        df.write.save(format="kafka", mode="append", topic=self.name, **self.options)

    def write_in_order(
        self, df: DataFrame, order: Sequence[str], batch: BatchId | None
    ) -> None:
        """Write each ``partition`` from one task, as Kafka only guarantees order per producer."""
        self.write(
            df.repartition("partition").sortWithinPartitions(*order).drop(*order)
        )


def open_topic(spark: SparkSession, uri: str) -> FolderTopic | KafkaTopic:
    """Open a topic from a ``kafka://<servers>/<name>?<option>=<value>`` URI or a folder path."""
    url = urlsplit(uri)
    if url.scheme == "kafka":
        return KafkaTopic(
            spark, url.netloc, url.path.lstrip("/"), **dict(parse_qsl(url.query))
        )
    return FolderTopic(SharedPath(spark, uri))


def _build_headers_expr(df: DataFrame) -> str:
    source_expr = "headers" if "headers" in df.columns else "NULL"
    return f"CAST({source_expr} AS {HEADERS_TYPE.simpleString()}) AS headers"
