"""Jobs that flatten nested invoices into one row or record per line item."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.avro_codec import AvroSchema, to_avro
from tillstream.functions.clock import event_time, utc_date
from tillstream.functions.csv_codec import to_csv_record
from tillstream.operators import json_schema
from tillstream.operators.flatten import (
    SALES_ITEM_COLUMNS,
    SALES_ITEM_COLUMNS_WITHOUT_STORE,
    to_payload_fields,
    flatten_file_lines,
    flatten,
    to_invoice_records,
    line_items,
    topic_items,
    union_items,
)
from tillstream.operators.items import enrich_line_items
from tillstream.operators.lag import build_lag_entries
from tillstream.schemas import FLAT_ITEM_SCHEMA, INVOICE_SCHEMA
from tillstream.sources.landing import LandingFolder
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import (
    AppendTable,
    DatePartitionedTable,
    SnapshotTable,
    Table,
)
from tillstream.streaming.runner import Run, Trigger
from tillstream.streaming.sinks import (
    BatchId,
    BatchSink,
    MultiTableSink,
    FanoutSink,
    FileSink,
    Sink,
)

EVERY_MINUTE = Trigger.every("1 minute")
TOPIC_FLATTEN = "topic-flatten"


def start_file_flatten(
    landing: LandingFolder,
    items: BatchSink,
    run: Run,
    files_per_batch: int = 1,
    columns: Sequence[str] = tuple(SALES_ITEM_COLUMNS),
) -> StreamingQuery:
    """Flatten JSON Lines files from a landing folder.

    The schema is inferred from the files present on the first run and stored with the checkpoint,
    so ``columns`` may also include undeclared invoice fields.
    """
    query_name = "file-flatten"
    fields_table = SnapshotTable(run.home(query_name) / "fields")
    if not fields_table.head().number:
        fields_table.write(json_schema.infer_field_types(landing.read(), "line_text"))
    inferred_schema = json_schema.build_schema(
        fields_table.read(), set(columns) - set(SALES_ITEM_COLUMNS)
    )
    schema = json_schema.apply_declared_types(inferred_schema, INVOICE_SCHEMA)
    sink = landing.cleared_after(
        FanoutSink(
            (lambda lines_df: flatten_file_lines(lines_df, columns, schema), items)
        )
    )
    return run.start(
        query_name, landing.read_stream(files_per_batch), sink, trigger=EVERY_MINUTE
    )


def start_landing_service(
    landing: LandingFolder, items: BatchSink, run: Run, files_per_batch: int = 1
) -> StreamingQuery:
    """Flatten JSON Lines files on arrival, tagging each item with its source file name."""
    columns = ["file_name", *SALES_ITEM_COLUMNS]
    flatten_sink = FanoutSink(
        (lambda lines_df: flatten_file_lines(lines_df, columns), items)
    )
    sink = landing.cleared_after(flatten_sink, one_pass=isinstance(items, AppendTable))
    return run.start("landing-service", landing.read_stream(files_per_batch), sink)


def start_topic_flatten(
    records: DataFrame,
    items: Sink,
    run: Run,
    columns: Sequence[str] = tuple(SALES_ITEM_COLUMNS_WITHOUT_STORE),
) -> StreamingQuery:
    """Flatten a topic of JSON invoices."""
    return run.start(
        TOPIC_FLATTEN, topic_items(records, columns), items, trigger=EVERY_MINUTE
    )


def start_watched_flatten(
    records: DataFrame,
    items: BatchSink,
    log: Table,
    last_offsets: Callable[[], Mapping[int, int]],
    run: Run,
) -> StreamingQuery:
    """Flatten a topic of JSON invoices and log per-partition consumer lag for each batch.

    ``last_offsets`` returns the highest offset currently in each partition of the topic.
    """

    def flatten_and_log_lag(batch_df: DataFrame, batch_id: BatchId) -> None:
        items.write(topic_items(batch_df, SALES_ITEM_COLUMNS), batch_id)
        previous_offsets = {
            int(partition): offset for partition, offset in log.head().note.items()
        }
        lag_df, consumed_offsets = build_lag_entries(
            batch_df, previous_offsets, last_offsets()
        )
        log.write(lag_df, batch_id, note=consumed_offsets)

    return run.start(
        "watched-flatten", records, MultiTableSink(flatten_and_log_lag, last=log)
    )


def daily_item_table(path: SharedPath) -> DatePartitionedTable:
    return DatePartitionedTable(path, "sale_date")


def start_daily_flatten(
    records: DataFrame, items: DatePartitionedTable, run: Run
) -> StreamingQuery:
    """Flatten a topic of JSON invoices into a table partitioned by sale date."""
    sale_date = utc_date(event_time("CreatedTime"))
    items_df = topic_items(records, FLAT_ITEM_SCHEMA.names).withColumn(
        "sale_date", sale_date
    )
    return run.start("daily-flatten", items_df, items, trigger=EVERY_MINUTE)


def compact_items(items: DatePartitionedTable, rows_per_file: int = 100_000) -> None:
    """Compact date partitions that have new small files. Safe while the stream is running."""
    items.compact(rows_per_file)


def start_avro_publisher(
    records: DataFrame, item_topic: Sink, schema: AvroSchema, run: Run
) -> StreamingQuery:
    """Publish each line item of a topic of JSON invoices as Avro, keyed by invoice number."""
    items_df = topic_items(records, schema.names)
    encoded_df = items_df.select(
        col("InvoiceNumber").alias("key"), to_avro(schema).alias("value")
    )
    return run.start("avro-items", encoded_df, item_topic)


def start_csv_publisher(
    invoices: DataFrame, item_topic: Sink, run: Run
) -> StreamingQuery:
    """Publish each line item of the typed invoice feed as CSV, keyed by invoice number."""
    items_df = flatten(to_payload_fields(invoices), FLAT_ITEM_SCHEMA.names)
    value = to_csv_record(*FLAT_ITEM_SCHEMA.names).alias("value")
    return run.start(
        "csv-items",
        items_df.select(items_df.InvoiceNumber.alias("key"), value),
        item_topic,
    )


def publish_invoices(invoices: DataFrame, topic: BatchSink) -> None:
    """Seed or backfill a topic with stored invoices as nested JSON, keyed by invoice number."""
    topic.write(to_invoice_records(invoices))


def start_item_union(
    json_invoices: DataFrame,
    avro_items: DataFrame,
    csv_items: DataFrame,
    items: Sink,
    schema: AvroSchema,
    run: Run,
) -> StreamingQuery:
    """Union the items from JSON, Avro and CSV topics; each resumes from its own offsets."""
    return run.start(
        "item-union", union_items(json_invoices, avro_items, csv_items, schema), items
    )


def start_enrichment(
    invoices: DataFrame, stores: DataFrame, products: DataFrame, items: Sink, run: Run
) -> StreamingQuery:
    """Enrich each line item with store and product master data and append it to the sink."""
    return run.start("enrichment", enrich_line_items(invoices, stores, products), items)


def item_table(path: SharedPath) -> FileSink:
    return FileSink(path, partition_by=["sale_date"])


def start_item_load(invoices: DataFrame, items: Sink, run: Run) -> StreamingQuery:
    """Incrementally load the line items of new invoices by sale date, then stop."""
    items_df = line_items(invoices).withColumn("sale_date", utc_date(event_time()))
    return run.start("item-load", items_df, items, trigger=Trigger.available_now())
