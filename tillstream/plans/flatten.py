"""Plans that flatten nested invoices into line items and reassemble them."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, input_file_name, unix_date

from tillstream.functions.avro_codec import AvroSchema
from tillstream.functions.clock import DAY, slot, week_start
from tillstream.jobs import flatten as jobs
from tillstream.operators.decode import decode_avro
from tillstream.operators.flatten import (
    SALES_ITEM_COLUMNS,
    flatten_file_lines,
    line_items,
    nest_items_by_invoice,
)
from tillstream.operators.json_schema import apply_declared_types
from tillstream.schemas import INVOICE_SCHEMA, LINE_ITEM_SCHEMA
from tillstream.sources.feeds import read_feed
from tillstream.sources.replay import FILES_PER_BATCH, Replay
from tillstream.sources.topics import last_offsets
from tillstream.storage.tables import AppendTable
from tillstream.streaming.sinks import FileSink


def flatten_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored invoice files through a landing directory and flatten them to JSON files.

    Produces one flat row per line item for reporting tools. The schema is inferred from the files,
    a line may contain an array of invoices, and processed files are cleared from the directory.
    """
    with Replay(spark, data_dir) as replay:
        landing = replay.landed()
        items_table = AppendTable(replay.output("items"), "json")
        replay.play(
            jobs.start_file_flatten,
            landing,
            items_table,
            files_per_batch=FILES_PER_BATCH,
        )
        if items_table.head().number:
            return items_table.read()
        return flatten_file_lines(
            landing.read(),
            SALES_ITEM_COLUMNS,
            apply_declared_types(None, INVOICE_SCHEMA),
        ).limit(0)


def flatten_invoice_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON invoice topic into a JSON file sink.

    Produces one flat row per line item for reporting tools, with the invoice header and delivery
    area. Malformed records and invoices without items are dropped; resent invoices are kept.
    """
    with Replay(spark, data_dir) as replay:
        items_sink = FileSink(replay.output("items"), "json")
        replay.play(
            jobs.start_topic_flatten, replay.stream("invoice_topic"), items_sink
        )
        return items_sink.read()


def flatten_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode invoices into numbered line items, keeping invoices without items as item 0.

    Use this instead of regular flattening when invoices are counted or looked up downstream.
    """
    item_fields = ["item_code", "item_qty", "total_value"]
    items_df = line_items(
        read_feed(spark, data_dir, "invoices"), *item_fields, keep_empty=True
    )
    return items_df.select(
        "arrival_id",
        "item_no",
        "invoice_number",
        "store_id",
        "delivery_address.city",
        *item_fields
    )


def reassemble_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild nested invoices from the Avro item topic for consumers that need whole invoices.

    Items are grouped by invoice number and creation time, and stay in arrival order. Duplicates
    are kept because a resent item is indistinguishable from a second identical item.
    """
    schema = AvroSchema.bundled()
    fields = [
        "InvoiceNumber",
        "CreatedTime",
        "StoreID",
        "CustomerCardNo",
        *LINE_ITEM_SCHEMA.names,
    ]
    records_df = read_feed(spark, data_dir, "item_topic")
    return nest_items_by_invoice(decode_avro(records_df, schema, schema.only(fields)))


def union_item_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the JSON, Avro and CSV topics into one flat item table in a single query.

    This makes downstream steps independent of the format a store sends. ``feed`` holds each row's
    source format. Malformed records are dropped and nothing is deduplicated.
    """
    with Replay(spark, data_dir) as replay:
        streams = map(replay.stream, ["invoice_topic", "item_topic", "item_csv_topic"])
        items_sink = FileSink(replay.output("items"))
        replay.play(jobs.start_item_union, *streams, items_sink, AvroSchema.bundled())
        return items_sink.read()


def enrich_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line item of the invoice stream to the store and product master data.

    Master data lags behind sales, so items with an unknown store or product are kept with nulls.
    """
    with Replay(spark, data_dir) as replay:
        stores_df = replay.table("stores")
        products_df = replay.table("products")
        items_sink = FileSink(replay.output("items"))
        replay.play(
            jobs.start_enrichment,
            replay.stream("invoices"),
            stores_df,
            products_df,
            items_sink,
        )
        return items_sink.read()


def scheduled_item_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item table in weekly incremental runs and return totals per run and sale date.

    Each run processes the files added since the previous run and then stops, so no cluster is
    needed between runs. Late-arriving invoices are stored under their original sale date.
    """
    with Replay(spark, data_dir) as replay:
        items_table = jobs.item_table(replay.output("items"))
        columns = [
            "arrival_id",
            "arrived_at",
            "invoice_number",
            "created_time",
            "store_id",
        ]
        arrival_week = unix_date(week_start("arrived_at"))
        invoices_df = replay.stream(
            "invoices", *columns, "line_items", cut=arrival_week
        )
        for _ in replay.slices():
            replay.catch_up(jobs.start_item_load, invoices_df, items_table)
        grouped = items_table.read().groupBy(
            week_start("arrived_at").alias("run_week"), "sale_date"
        )
        return grouped.agg(
            count("*").alias("item_rows"), F.sum("total_value").alias("revenue")
        )


def compact_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the invoice topic in daily batches, compacting the output midway and at the end.

    Every batch writes small files, including to older partitions for late-arriving invoices, and
    these slow down reads. Returns the item count, revenue and file count per sale date.
    """
    with Replay(spark, data_dir) as replay:
        items_table = jobs.daily_item_table(replay.output("items"))
        arrival_day = slot("appended_at", DAY)
        (midpoint,) = (
            replay.table("invoice_topic").agg(avg(arrival_day)).fillna(0).first()
        )
        records_df = replay.stream("invoice_topic", cut=arrival_day)
        for cutoff in (midpoint, math.inf):
            replay.play(jobs.start_daily_flatten, records_df, items_table, until=cutoff)
            jobs.compact_items(items_table)
        return (
            items_table.read()
            .withColumn("file", input_file_name())
            .groupBy("sale_date")
            .agg(
                count("*").alias("item_rows"),
                F.sum("TotalValue").alias("revenue"),
                count_distinct("file").alias("files"),
            )
        )


def consumer_lag_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the invoice topic backlog in daily batches and return the consumer lag log.

    Each batch logs the offsets read and the remaining lag per partition, which shows when the
    consumer will catch up and which partition is the bottleneck.
    """
    with Replay(spark, data_dir) as replay:
        items_table = AppendTable(replay.output("items"), "json")
        lag_table = AppendTable(replay.output("lag"))
        end_offsets = last_offsets(replay.table("invoice_topic"))
        records_df = replay.stream("invoice_topic", cut=slot("appended_at", DAY))
        replay.play(
            jobs.start_watched_flatten,
            records_df,
            items_table,
            lag_table,
            lambda: end_offsets,
        )
        return lag_table.read()
