"""Landing folders for ingesting text files line by line."""

import threading
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    lit,
    replace,
    substr,
    substring_index,
    try_url_decode,
)

from tillstream.storage.files import ManagedFolder, SharedPath
from tillstream.streaming.sinks import BatchId, BatchSink, MultiTableSink

# By default, Spark silently skips files modified more than a week before the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# The _MARK prefix prevents an empty file name from becoming a null partition value.
_FILE, _MARK = "file", "-"


class LandingFolder:
    """A read-only landing folder populated by external producers, which also handle cleanup.

    Output columns are ``file_name``, ``line_text`` and ``file_path``.
    """

    def __init__(self, path: SharedPath):
        self.path = path

    def read(self) -> DataFrame:
        """Read the lines of all files currently in the folder."""
        return self._lines(self.path.spark.read)

    def read_stream(self, files_per_batch: int = 1) -> DataFrame:
        """Stream the folder's lines, processing each file once."""
        reader = self.path.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        return self._lines(reader.option("maxFilesPerTrigger", files_per_batch))

    def cleared_after(self, sink: BatchSink, one_pass: bool = False) -> BatchSink:
        """Wrap ``sink`` to delete each batch's source files after writing (managed folders only).

        Set ``one_pass`` if ``sink`` is guaranteed to consume all rows in a single pass, so file
        paths can be collected during the write. Otherwise the batch is rescanned to find them.
        """
        return sink

    def _lines(self, reader) -> DataFrame:
        lines = reader.text(str(self.path))
        return lines.selectExpr(
            "_metadata.file_name", "value AS line_text", "_metadata.file_path"
        )


class ManagedLandingFolder(LandingFolder):
    """A new landing folder owned by this run, which cleans up the files it writes there.

    Jobs reading from it can be restarted any number of times. Each logical file is written in
    parallel as a subfolder of part files, so files can be arbitrarily large.
    """

    def __init__(self, parent: SharedPath):
        super().__init__(ManagedFolder(parent, "landing"))
        self._unread: dict[tuple[str, str], tuple[ManagedFolder, set[str]]] = {}
        self._listing = threading.Lock()

    def land(self, lines: DataFrame) -> None:
        """Write ``file_name`` and ``line_text`` rows as files and publish them atomically."""
        delivery_dir = ManagedFolder(self.path, "_delivery")
        keyed_df = lines.select(
            "line_text", concat(lit(_MARK), "file_name").alias(_FILE)
        )
        keyed_df.hint("rebalance", _FILE).write.partitionBy(_FILE).mode("append").text(
            str(delivery_dir)
        )
        with self._listing:
            delivery_dir.publish_as(self.path / delivery_dir.name.removeprefix("_"))
            for partition_name, partition_dir in delivery_dir.subfolders().items():
                self._unread[delivery_dir.name, partition_name] = partition_dir, set(
                    partition_dir.file_names()
                )

    def cleared_after(self, sink: BatchSink, one_pass: bool = False) -> BatchSink:
        # A retried batch may be missing source files, but only if the sink already committed it.
        def write_and_clean_up(lines: DataFrame, batch: BatchId) -> None:
            is_new_batch = not sink.holds(batch)
            if is_new_batch and one_pass:
                observation = Observation()
                sink.write(
                    lines.observe(observation, collect_set("file_path").alias("paths")),
                    batch,
                )
                paths = observation.get["paths"]
            else:
                if is_new_batch:
                    sink.write(lines, batch)
                paths = [
                    path for (path,) in lines.select("file_path").distinct().collect()
                ]
            with self._listing:
                for path in paths:
                    self._tick_off(*unquote(path).split("/")[-3:])

        return MultiTableSink(write_and_clean_up, last=BatchSink())

    def _tick_off(
        self, delivery_name: str, partition_name: str, part_file: str
    ) -> None:
        partition_dir, pending_files = self._unread.get(
            (delivery_name, partition_name), (None, set())
        )
        pending_files.discard(part_file)
        if partition_dir and not pending_files:
            partition_dir.remove()
            del self._unread[delivery_name, partition_name]

    def _lines(self, reader) -> DataFrame:
        lines = reader.text(str(self.path), lineSep="\n", recursiveFileLookup=True)
        partition_name = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        # Decode twice: the name was escaped as a partition value and again as part of a URI.
        file_name = substr(
            _url_decode(_url_decode(partition_name)), lit(len(f"{_FILE}={_MARK}") + 1)
        )
        line_text = col("value").alias("line_text")
        return lines.select(
            file_name.alias("file_name"), line_text, "_metadata.file_path"
        )


def _url_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
