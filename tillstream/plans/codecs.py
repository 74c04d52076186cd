"""Reading and writing the three payload formats: JSON, Avro and CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, json_object_keys

from tillstream.functions.avro_codec import AvroSchema
from tillstream.jobs import intake
from tillstream.jobs.flatten import (
    publish_invoices,
    start_avro_publisher,
    start_csv_publisher,
)
from tillstream.jobs.payments import start_payment_publisher
from tillstream.operators.decode import (
    decode_avro,
    decode_csv,
    decode_invoice,
    filter_readable,
)
from tillstream.schemas import FLAT_ITEM_SCHEMA
from tillstream.sources.feeds import read_feed
from tillstream.sources.replay import Replay
from tillstream.sources.topics import (
    POSITION_COLUMNS,
    FolderTopic,
    decode_key,
    decode_value,
)
from tillstream.streaming.sinks import FileSink


def decode_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON invoice topic into a typed, nested table with one row per record.

    Analysts can query it without parsing. Rows keep their partition and offset, and a value that
    is not a JSON object yields a row of null fields flagged as ``broken``.
    """
    with Replay(spark, data_dir) as replay:
        sink = FileSink(replay.output("invoices"))
        replay.play(intake.start_invoice_decoder, replay.stream("invoice_topic"), sink)
        return sink.read()


def decode_items_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro item topic into typed rows; malformed values yield flagged null rows.

    Valid items are written to one directory. Values without a complete record are written
    unmodified to a dead-letter directory so that they can be inspected and republished.
    """
    with Replay(spark, data_dir) as replay:
        records = replay.stream("item_topic")
        items = intake.decoded_table(replay.output("items"))
        replay.play(intake.start_avro_decoder, records, items, AvroSchema.bundled())
        return items.read().drop("msg_value")


def decode_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the CSV item topic into typed rows; malformed values yield flagged null rows.

    Header lines and records with the wrong field count or text in numeric fields are malformed.
    They are written unmodified to a dead-letter directory.
    """
    with Replay(spark, data_dir) as replay:
        items = intake.decoded_table(replay.output("items"))
        replay.play(intake.start_csv_decoder, replay.stream("item_csv_topic"), items)
        return items.read().drop("key", "msg_value")


def avro_reader_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid Avro items using the newer reader schema.

    Schema evolution lets consumers upgrade before producers: fields are matched by name, the
    quantity type is widened, and the new payment method field takes its default.
    """
    writer_schema = AvroSchema.bundled("flat_item")
    reader_schema = AvroSchema.bundled("flat_item_v2")
    items = decode_avro(
        read_feed(spark, data_dir, "item_topic"), writer_schema, reader_schema
    )
    return filter_readable(items).select(*POSITION_COLUMNS, *reader_schema.names)


def avro_logical_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payments as Avro and return each hex-encoded value with its decoded fields.

    Avro logical types preserve the exact amounts and typed timestamps that accounting needs.
    Amounts are rounded to cents, and those with more than twelve integer digits become null.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("payments"))
        replay.play(start_payment_publisher, replay.stream("payments"), topic)
        return decode_avro(topic.read(), AvroSchema.bundled("payment")).select(
            F.hex("msg_value").alias("value_hex"),
            "payment_id",
            col("invoice_ref").cast("string").alias("invoice_number"),
            *("paid_at", "arrival_date", "amount", "approved"),
        )


def publish_items_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON invoices' line items as Avro and return the keys and hex-encoded values.

    The reward jobs consume this compactly encoded topic, which is keyed by invoice number.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("invoice-items"))
        records = replay.stream("invoice_topic")
        replay.play(start_avro_publisher, records, topic, AvroSchema.bundled())
        return topic.read().select(decode_key(), F.hex("msg_value").alias("value_hex"))


def publish_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed invoices' line items as CSV and return the raw and decoded records.

    This serves consumers without a JSON or Avro reader. CSV cannot distinguish empty strings from
    nulls, so both are read back as null.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("invoice-items-csv"))
        replay.play(start_csv_publisher, replay.stream("invoices"), topic)
        return decode_csv(topic.read()).select(
            decode_key(), decode_value(), *FLAT_ITEM_SCHEMA.names
        )


def publish_invoices_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a topic from the stored invoices and return each record with summary fields.

    The JSON matches what the tills send, so any job on the invoice topic can reprocess history.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("invoices"))
        publish_invoices(replay.table("invoices"), topic)
        fields = ["CreatedTime", "TotalAmount", "AddressLine", "ItemQty"]
        return decode_invoice(topic.read(), fields).select(
            decode_key(),
            decode_value(),
            "CreatedTime",
            "TotalAmount",
            "DeliveryAddress.AddressLine",
            array_size("InvoiceLineItems").alias("item_count"),
            array_size(json_object_keys(decode_value())).alias("field_count"),
        )
