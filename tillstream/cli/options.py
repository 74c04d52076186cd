"""CLI option types, each of which converts a raw string value into a job argument."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.avro_codec import AvroSchema
from tillstream.jobs.intake import ROUTES
from tillstream.operators.joins import HotKeys
from tillstream.sources.feeds import SCHEMAS, read_feed_stream
from tillstream.sources.landing import LandingFolder
from tillstream.sources.lines import read_line_stream
from tillstream.sources.topics import (
    FolderTopic,
    StartingOffsets,
    last_offsets,
    open_topic,
)
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import AppendTable, SnapshotTable
from tillstream.streaming.runner import Run
from tillstream.streaming.sinks import FileSink, FormatSink


@dataclass(frozen=True)
class Context:
    """Runtime context for resolving option values. ``run`` is ``None`` for batch jobs."""

    spark: SparkSession
    run: Run | None
    read_options: Mapping[str, str]
    start: StartingOffsets = "earliest"


@dataclass(frozen=True)
class Option:
    """A CLI option. If it is omitted and has no ``default``, the job's own default applies."""

    metavar: str
    help: str
    open: Callable[[Context, str], object]
    required: bool = True
    default: str | None = None


def path_option(
    help: str, factory: Callable[[SharedPath], object] = lambda path: path
) -> Option:
    return Option(
        "PATH", help, lambda context, text: factory(SharedPath(context.spark, text))
    )


def keyed(factory: Callable[[SharedPath], object]) -> Option:
    return path_option("table with one row per key", factory)


def optional_setting(
    metavar: str, help: str, parse: Callable[[str], object] = str
) -> Option:
    return Option(metavar, help, lambda context, text: parse(text), required=False)


def minutes_option(help: str) -> Option:
    return optional_setting(
        "MINUTES", help, lambda text: timedelta(minutes=float(text))
    )


def stored(feed_name: str) -> Option:
    def read_parquet(path: SharedPath) -> DataFrame:
        return path.spark.read.schema(SCHEMAS[feed_name]).parquet(str(path))

    return path_option(
        f"Parquet file or folder with the columns of the feed {feed_name}", read_parquet
    )


def parquet_stream_option(feed_name: str) -> Option:
    def read_stream(context: Context, text: str) -> DataFrame:
        return read_feed_stream(
            SharedPath(context.spark, text), feed_name, **context.read_options
        )

    return Option(
        "PATH", f"folder in which Parquet files of {feed_name} land", read_stream
    )


def allow_console(sink_option: Option) -> Option:
    def open_sink(context: Context, text: str) -> object:
        if text == "console":
            return FormatSink("console", truncate=False)
        return sink_option.open(context, text)

    return replace(
        sink_option, help=f"{sink_option.help}, or 'console'", open=open_sink
    )


def _open_record_stream(context: Context, address: str) -> DataFrame:
    if address.endswith(".parquet"):
        if context.start != "earliest":
            raise ValueError(
                f"the stored topic {address} can only be read from its start"
            )
        return parquet_stream_option("invoice_topic").open(context, address)
    topic = open_topic(context.spark, address)
    return topic.subscribe(
        context.run.checkpoint, context.start, **context.read_options
    )


def _make_end_offsets_reader(path: SharedPath) -> Callable[[], dict[int, int]]:
    if path.name.endswith(".parquet"):
        return lambda: last_offsets(path.spark.read.parquet(str(path)))
    return FolderTopic(path).last_offsets


def _parse_hot_keys(text: str) -> HotKeys:
    invoice_keys, _, payment_keys = text.partition("/")
    return HotKeys(
        *(keys.split(",") if keys else [] for keys in (invoice_keys, payment_keys))
    )


def _open_route_topics(context: Context, address: str) -> dict:
    return {
        route: open_topic(context.spark, address.format(route=route))
        for route in ROUTES
    }


def _load_avro_schema(context: Context, text: str) -> AvroSchema:
    return (
        AvroSchema.load(SharedPath(context.spark, text))
        if text
        else AvroSchema.bundled()
    )


_TOPIC_HELP = "kafka://<servers>/<name> or a topic folder"

TOPIC = Option(
    "TOPIC", _TOPIC_HELP, lambda context, text: open_topic(context.spark, text)
)
RECORDS = Option(
    "TOPIC", f"{_TOPIC_HELP} or a stored *.parquet topic", _open_record_stream
)
TOPIC_END_OFFSETS = path_option(
    "the source's topic folder or stored topic, to find its end",
    _make_end_offsets_reader,
)
ROUTE_TOPICS = Option(
    "TOPIC",
    f"{_TOPIC_HELP}, with {{route}} for each of {', '.join(ROUTES)}",
    _open_route_topics,
)
LINES = Option(
    "ADDRESS",
    "folder of text files, stored *.parquet feed or socket://<host>:<port>",
    lambda context, text: read_line_stream(context.spark, text, **context.read_options),
)
INVOICES = parquet_stream_option("invoices")
PAYMENTS = parquet_stream_option("payments")
LANDING = path_option(
    "folder in which JSON-lines files land; it is only read", LandingFolder
)

JSON_FILES = allow_console(
    path_option("folder of JSON files", partial(FileSink, format="json"))
)
JSON_TABLE = allow_console(
    path_option("table of JSON files", partial(AppendTable, format="json"))
)
PARQUET_FILES = allow_console(path_option("folder of Parquet files", FileSink))
APPEND_TABLE = path_option("table that grows batch by batch", AppendTable)
SNAPSHOT_TABLE = path_option("table that is replaced as a whole", SnapshotTable)

AVRO = Option(
    "PATH", "Avro schema file (default: the flat item)", _load_avro_schema, False, ""
)
START = optional_setting(
    "earliest|latest", "where to begin at the first start (default: latest)"
)
FILES_PER_BATCH = optional_setting("N", "files to take per batch (default: 1)", int)
HOT_INVOICE_NUMBERS = optional_setting(
    "NUMBER,NUMBER/NUMBER",
    "numbers on too many invoices, and after a slash on too many payments, for one task; "
    "counts at the first start only",
    _parse_hot_keys,
)
