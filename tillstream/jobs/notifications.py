"""Streaming jobs that notify customers of the loyalty points earned on each invoice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.decode import decode_invoice, decode_json
from tillstream.operators.dedup import first_per_key
from tillstream.operators.flatten import SALES_ITEM_COLUMNS, flatten, topic_items
from tillstream.operators.loyalty import (
    SHORT_NOTIFICATION_FIELDS,
    build_points_notifications,
    notifications,
)
from tillstream.schemas import NOTIFICATION_SCHEMA
from tillstream.sources.topics import (
    FolderTopic,
    KafkaTopic,
    StartingOffsets,
    decode_key,
    origin,
)
from tillstream.streaming.runner import Run, Trigger
from tillstream.streaming.sinks import BatchSink, FanoutSink, Sink


def start_notifications(
    records: DataFrame, topic: Sink, run: Run, keyed_only: bool = False
) -> StreamingQuery:
    """Publish a notification per JSON invoice; ``keyed_only`` skips null invoice numbers."""
    if keyed_only:
        keyed_invoices = decode_invoice(records, NOTIFICATION_SCHEMA.names).dropna(
            subset="InvoiceNumber"
        )
        return run.start(
            "notifications",
            build_points_notifications(keyed_invoices, SHORT_NOTIFICATION_FIELDS),
            topic,
        )
    return run.start("notifications", notifications(records), topic)


def start_instant_notifications(
    source: FolderTopic | KafkaTopic,
    topic: Sink,
    run: Run,
    start: StartingOffsets = "latest",
) -> StreamingQuery:
    """Publish notifications with the lowest latency that the source and sink support.

    Kafka-to-Kafka queries use the continuous trigger. Spark does not support continuous
    processing for files, so folder topics fall back to back-to-back micro-batches.
    """
    query_name = "instant-notifications"
    is_kafka_to_kafka = isinstance(source, KafkaTopic) and isinstance(topic, KafkaTopic)
    trigger = Trigger.continuous() if is_kafka_to_kafka else Trigger.back_to_back()
    records = source.subscribe(run.home(query_name), start)
    return run.start(query_name, notifications(records), topic, trigger=trigger)


def start_notify_and_flatten(
    records: DataFrame, topic: Sink, items: Sink, run: Run
) -> list[StreamingQuery]:
    """Publish notifications and write flattened items in two queries that recover independently."""
    return run.start_all(
        lambda: run.start(
            "notify", notifications(records, NOTIFICATION_SCHEMA.names), topic
        ),
        lambda: run.start("flatten", topic_items(records, SALES_ITEM_COLUMNS), items),
    )


def start_shared_notify_and_flatten(
    records: DataFrame, topic: BatchSink, items: BatchSink, run: Run
) -> StreamingQuery:
    """Publish notifications and write flattened items, reading and decoding the topic only once.

    This halves the work of two separate queries, but the outputs can only stop and resume together.
    """
    decoded = decode_invoice(
        records, {*NOTIFICATION_SCHEMA.names, *SALES_ITEM_COLUMNS}
    ).drop("msg_value")
    sink = FanoutSink(
        (
            lambda invoices: build_points_notifications(
                invoices, NOTIFICATION_SCHEMA.names
            ),
            topic,
        ),
        (lambda invoices: flatten(invoices, SALES_ITEM_COLUMNS), items),
    )
    return run.start("notify-and-flatten", decoded, sink)


def start_notification_store(
    records: DataFrame, table: BatchSink, run: Run
) -> StreamingQuery:
    """Write notifications to a table, deduplicating producer resends by their origin."""
    decoded = decode_json(records, NOTIFICATION_SCHEMA).select(
        struct(*origin()).alias("origin"),
        decode_key().alias("InvoiceNumber"),
        "CustomerCardNo",
        "EarnedLoyaltyPoints",
    )
    deduplicated = first_per_key(decoded, "origin", order=["InvoiceNumber"])
    flattened = deduplicated.select("origin.*", "*").drop("origin")
    return run.start("notification-store", flattened, table, "update")
