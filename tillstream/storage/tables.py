"""Tables with atomic, exactly-once micro-batch commits.

A table is a directory of ``commit=<n>`` subdirectories containing plain data files. Spark writes
each batch to a hidden staging directory, which is then renamed, so readers never see a partial
batch. Each commit records the last batch ID of every writer, which makes retries idempotent.
Like Spark checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    pmod,
    try_element_at,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillstream.storage.files import ManagedFolder, SharedPath
from tillstream.streaming.sinks import BatchId, BatchSink, FileSink

COMMIT_COLUMN = "commit"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Column merge rules for keyed tables: associative SQL aggregates, where {0} is the column.
MERGE_LATEST = "max_by({0}, commit)"
MERGE_SUM = "sum({0})"
MERGE_MAX = "max({0})"


@dataclass(frozen=True)
class Commit:
    """Metadata stored with each commit. Number 0 represents a table with no commits."""

    number: int = 0
    micros: int = 0
    schema: dict | None = None
    batches: dict[str, int] = field(default_factory=dict)
    note: dict = field(default_factory=dict)
    kind: str = ""
    layout: dict = field(default_factory=dict)

    def holds(self, batch: BatchId | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.writer, -1)


class Table(BatchSink):
    """Base class for tables. Subclasses define how commits combine into the table's contents."""

    kind: str
    # How long superseded commits are retained, so that in-flight reads can finish.
    retention_seconds = 3600.0

    def __init__(
        self,
        path: SharedPath,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.path = path
        self.format = format
        self.partition_by = list(partition_by)
        self.write_options: dict[str, object] = {}
        self._known = Commit()
        self._written: dict[int, ManagedFolder] = {}
        self._replaced: list[tuple[float, ManagedFolder]] = []

    def head(self) -> Commit:
        """Return the latest commit."""
        if (version := self._latest()) > self._known.number:
            self._known = Commit(**(self._folder(version) / "_commit.json").read_json())
        return self._known

    def holds(self, batch: BatchId) -> bool:
        return self.head().holds(batch)

    def write(
        self, rows: DataFrame, batch: BatchId | None = None, note: dict | None = None
    ) -> None:
        """Atomically commit ``rows`` and ``note`` metadata, unless ``batch`` is already committed."""
        while not (head := self.head()).holds(batch):
            commit = self._successor(head)
            commit_df = self._next_content(rows, head, commit.micros)
            commit = replace(
                commit,
                schema=commit_df.schema.jsonValue(),
                batches=head.batches | ({batch.writer: batch.number} if batch else {}),
                note=self._next_note(head, note or {}),
            )
            staging_dir = self._drafted(commit_df, commit)
            if staging_dir.publish_as(self._folder(commit.number)):
                self._known = commit
                self._retire(commit.number, staging_dir)
                return
            staging_dir.remove()

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. With no commits, return zero rows with ``like``'s schema."""
        head = self.head()
        if head.number:
            return self._content(head)
        if like is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return like.limit(0)

    def _layout(self) -> dict:
        """Return the constructor arguments needed to reopen this table."""
        return {"format": self.format, "partition_by": self.partition_by}

    def _latest(self) -> int:
        dir_name = self.path.last_name(f"{COMMIT_COLUMN}=*")
        return int(dir_name.removeprefix(f"{COMMIT_COLUMN}=")) if dir_name else 0

    def _successor(self, head: Commit) -> Commit:
        """Build the commit that follows ``head``, without its schema or batch-specific metadata."""
        if head.number and (head.kind, head.layout) != (self.kind, self._layout()):
            raise ValueError(
                f"{self.path} holds another table: {head.kind}, {head.layout}"
            )
        # Keep commit timestamps strictly increasing even if the system clock moves backwards.
        timestamp_micros = max(time.time_ns() // 1000, head.micros + 1)
        return Commit(
            head.number + 1,
            timestamp_micros,
            batches=head.batches,
            kind=self.kind,
            layout=self._layout(),
        )

    def _drafted(self, df: DataFrame, commit: Commit) -> ManagedFolder:
        staging_dir = ManagedFolder(self.path, "_draft")
        try:
            writer = df.write.option(_SUCCESS_MARKER_KEY, False).options(
                **self.write_options
            )
            writer.save(
                str(staging_dir), self.format, "append", self.partition_by or None
            )
        except Exception:
            staging_dir.remove()
            raise
        (staging_dir / "_commit.json").write_json(asdict(commit))
        return staging_dir

    def _live(self, head_version: int) -> Sequence[int]:
        """Return the numbers of the commits that make up the table at ``head_version``."""
        raise NotImplementedError

    def _next_content(
        self, df: DataFrame, head: Commit, timestamp_micros: int
    ) -> DataFrame:
        """Return the rows to store for ``df`` in the commit after ``head``, at the given time."""
        return df

    def _next_note(self, head: Commit, note: dict) -> dict:
        return note

    def _content(self, head: Commit) -> DataFrame:
        return self._scan(head, self._live(head.number)).drop(COMMIT_COLUMN)

    def _scan(self, head: Commit, versions: Sequence[int]) -> DataFrame:
        return self._load(head, [str(self._folder(version)) for version in versions])

    def _load(self, head: Commit, paths: list[str]) -> DataFrame:
        schema = _add_commit_field(StructType.fromJson(head.schema))
        df = self.path.spark.read.load(
            paths, self.format, schema, basePath=str(self.path)
        )
        # Restore the column order, since Spark moves partition columns to the end.
        return df.select(schema.names) if self.partition_by else df

    def _folder(self, version: int) -> SharedPath:
        return self.path / f"{COMMIT_COLUMN}={version:010d}"

    def _retire(self, head_version: int, commit_dir: ManagedFolder) -> None:
        """Delete superseded commits written by this instance once their retention has expired."""
        now = time.monotonic()
        self._written[head_version] = commit_dir
        for version in sorted(self._written.keys() - self._live(head_version)):
            self._replaced.append((now, self._written.pop(version)))
        while self._replaced and self._replaced[0][0] + self.retention_seconds <= now:
            self._replaced.pop(0)[1].remove()


class AppendTable(Table):
    """An append-only table."""

    kind = "append"

    def read_after(self, after: int, like: DataFrame | None = None) -> DataFrame:
        """Read only commits numbered above ``after``, pruning the files of earlier commits."""
        df = self.read(like)
        # Spark can still resolve the dropped partition column in a filter.
        return df.filter(col(COMMIT_COLUMN) > after) if after else df

    def read_stream(
        self, schema: StructType, after: int = 0, **options: object
    ) -> DataFrame:
        """Read the table as a stream, including only commits numbered above ``after``."""
        stream_df = self.path.spark.readStream.load(
            str(self.path.mkdirs()), self.format, _add_commit_field(schema), **options
        )
        return stream_df.filter(col(COMMIT_COLUMN) > after).drop(COMMIT_COLUMN)

    def adopt(self, staging_dir: ManagedFolder, schema: StructType) -> None:
        """Publish staged files as the next commit without a Spark job. Assumes a single writer."""
        head = self.head()
        note = self._next_note(head, {})
        commit = replace(self._successor(head), schema=schema.jsonValue(), note=note)
        (staging_dir / "_commit.json").write_json(asdict(commit))
        if not staging_dir.publish_as(self._folder(commit.number)):
            staging_dir.remove()
            raise RuntimeError(
                f"{self.path} was written by somebody else in the meantime"
            )
        self._known = commit
        self._retire(commit.number, staging_dir)

    def _latest(self) -> int:
        """Return the latest commit number.

        Numbers are contiguous, so once one is cached, a potentially large directory listing is
        needed only if another writer has committed.
        """
        cached_version = self._known.number
        return (
            cached_version
            if cached_version and not self._folder(cached_version + 1).exists()
            else super()._latest()
        )

    def _content(self, head: Commit) -> DataFrame:
        return (
            self._load(head, [str(self.path)])
            .filter(f"{COMMIT_COLUMN} <= {head.number}")
            .drop(COMMIT_COLUMN)
        )

    def _retire(self, head_version: int, commit_dir: ManagedFolder) -> None:
        """Do nothing, since append-only commits are never superseded."""


class DatePartitionedTable(AppendTable):
    """An append table partitioned by the date column ``by_day``, with small-file compaction.

    A compaction is a regular commit that records, for each rewritten partition, the last commit it
    supersedes. It is therefore atomic and can run concurrently with appends.
    """

    kind = "daily"

    def __init__(self, path: SharedPath, by_day: str):
        super().__init__(path, partition_by=[by_day])
        self.by_day = by_day

    def compact(self, max_rows_per_file: int) -> None:
        """Compact partitions that have new files, writing at most ``max_rows_per_file`` per file.

        Superseded files are deleted only if this instance wrote them. The rest remain on disk but
        are never read.
        """
        head = self.head()
        day_col = _format_partition_date(self.by_day).alias("day")
        if not head.number:
            return
        active_df = self._uncompacted(head)
        compacted_through, compaction_version = (
            head.note.get(key, 0) for key in ("through", "compacted_in")
        )
        new_df = active_df.filter(
            f"{COMMIT_COLUMN} > {compacted_through} AND {COMMIT_COLUMN} != {compaction_version}"
        )
        if not (
            days := [day for (day,) in new_df.select(day_col).distinct().collect()]
        ):
            return

        row_hash = xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
        df = active_df.filter(day_col.isin(days)).select("*", day_col, row_hash)
        # Small enough to broadcast: at most one row per calendar day.
        file_counts_df = df.groupBy("day").agg(
            ceil(count("*") / max_rows_per_file).alias("files")
        )
        compacted_df = df.join(broadcast(file_counts_df), "day").repartition(
            "day", pmod("place", "files")
        )
        self.write_options["maxRecordsPerFile"] = max_rows_per_file
        note = {"through": head.number, "replaced": dict.fromkeys(days, head.number)}
        self.write(compacted_df.drop(COMMIT_COLUMN, "day", "place", "files"), note=note)
        self._remove_own({f"{self.by_day}={day}" for day in days}, head.number)

    def _remove_own(self, partitions: set[str], max_version: int) -> None:
        for version in [
            version for version in list(self._written) if version <= max_version
        ]:
            partition_dirs = self._written[version].subfolders()
            for partition in partition_dirs.keys() & partitions:
                partition_dirs[partition].remove()
            if partition_dirs.keys() <= partitions:
                del self._written[version]

    def _layout(self) -> dict:
        return {"by_day": self.by_day}

    def _next_note(self, head: Commit, note: dict) -> dict:
        if not note:
            return head.note
        if head.note.get("compacted_in", 0) > note["through"]:
            raise RuntimeError(
                f"{self.path} was compacted by somebody else in the meantime"
            )
        replaced_by_day = head.note.get("replaced", {}) | note["replaced"]
        return note | {"replaced": replaced_by_day, "compacted_in": head.number + 1}

    def _uncompacted(self, head: Commit) -> DataFrame:
        """Read the files not superseded by a compaction, including the commit column."""
        replaced_json = json.dumps(head.note.get("replaced", {}))
        replaced_by_day = from_json(lit(replaced_json), "map<string, long>")
        min_version = (
            zeroifnull(
                try_element_at(replaced_by_day, _format_partition_date(self.by_day))
            )
            + 1
        )
        return self._load(head, [str(self.path)]).filter(
            col(COMMIT_COLUMN).between(min_version, head.number)
        )

    def _content(self, head: Commit) -> DataFrame:
        return self._uncompacted(head).drop(COMMIT_COLUMN)

    def _retire(self, head_version: int, commit_dir: ManagedFolder) -> None:
        self._written[head_version] = commit_dir


class SnapshotTable(Table):
    """A table that is fully overwritten by each batch."""

    kind = "snapshot"

    def _live(self, head_version: int) -> Sequence[int]:
        return [head_version]


class KeyedTable(Table):
    """An upsert table with one row per key. Each batch must contain at most one row per key.

    ``merge`` is either one rule for all value columns or a mapping of column to rule. For example,
    ``MERGE_LATEST`` overwrites the stored value and ``MERGE_SUM`` adds to it.

    The table is merge-on-read: a batch writes only its own rows, regardless of table size. Every
    8th commit compacts the previous 7, every 64th the previous 63, and so on, so both read and
    write amplification grow only logarithmically.
    """

    kind = "keyed"
    fan_in = 8

    def __init__(
        self,
        path: SharedPath,
        keys: Sequence[str],
        merge: str | Mapping[str, str] = MERGE_LATEST,
        by_day: str | None = None,
    ):
        super().__init__(path, partition_by=[by_day] if by_day else [])
        self.keys = list(keys)
        self.merge = merge
        self.by_day = by_day

    def lookup(self, keys_df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``, which contains some or all of the key columns.

        If the table is partitioned by a date key (``by_day``) that is present in ``keys_df``, only
        the matching partitions are read.
        """
        head = self.head()
        if not head.number:
            return self.read(like)
        stored_df = self._scan(head, self._live(head.number))
        if self.by_day in keys_df.columns:
            days = [
                day
                for (day,) in keys_df.select(_format_partition_date(self.by_day))
                .distinct()
                .collect()
            ]
            stored_df = stored_df.filter(_format_partition_date(self.by_day).isin(days))
        join_conditions = [
            col(f"stored.{key}").eqNullSafe(col(f"wanted.{key}"))
            for key in keys_df.columns
        ]
        return self._merged(
            stored_df.alias("stored").join(
                keys_df.alias("wanted"), join_conditions, "left_semi"
            )
        )

    def _layout(self) -> dict:
        layout = {"keys": self.keys, "merge": self.merge}
        return layout | {"by_day": self.by_day} if self.by_day else layout

    def _live(self, head_version: int) -> Sequence[int]:
        versions = []
        while head_version:
            versions.append(head_version)
            span = 1
            while head_version % (span * self.fan_in) == 0:
                span *= self.fan_in
            head_version -= span
        return versions

    def _next_content(
        self, df: DataFrame, head: Commit, timestamp_micros: int
    ) -> DataFrame:
        versions_to_compact = sorted(
            set(self._live(head.number)) - set(self._live(head.number + 1))
        )
        if not versions_to_compact:
            return df
        incoming_df = df.withColumn(COMMIT_COLUMN, lit(head.number + 1))
        return self._merged(
            incoming_df.unionByName(self._scan(head, versions_to_compact))
        )

    def _content(self, head: Commit) -> DataFrame:
        active_versions = self._live(head.number)
        df = self._scan(head, active_versions)
        return self._merged(df) if len(active_versions) > 1 else df.drop(COMMIT_COLUMN)

    def _merged(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != COMMIT_COLUMN]
        value_columns = [name for name in columns if name not in self.keys]
        merge_rules = (
            self.merge
            if isinstance(self.merge, Mapping)
            else dict.fromkeys(value_columns, self.merge)
        )
        agg_exprs = [
            expr(f"{merge_rules[name].format(f'`{name}`')} AS `{name}`")
            for name in value_columns
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs).select(*columns)


def read_output(path: SharedPath) -> DataFrame:
    """Read any table, directory-backed topic or file sink using its stored metadata."""
    head = Table(path).head()
    if not head.number:
        return FileSink.at(path).read()
    table_classes = {
        cls.kind: cls
        for cls in (AppendTable, DatePartitionedTable, SnapshotTable, KeyedTable)
    }
    return table_classes[head.kind](path, **head.layout).read()


def _format_partition_date(column: str) -> Column:
    """Format a date column as it appears in partition directory names."""
    return coalesce(col(column).cast("string"), lit("__HIVE_DEFAULT_PARTITION__"))


def _add_commit_field(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(COMMIT_COLUMN, LongType())])
