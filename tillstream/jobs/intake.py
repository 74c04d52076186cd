"""Ingestion jobs that decode, route and audit incoming records without dropping any."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.avro_codec import AvroSchema
from tillstream.operators import json_schema, quality
from tillstream.operators.alerts import TILL_KEY
from tillstream.operators.decode import decode_avro, decode_csv, decode_invoice
from tillstream.schemas import FLAT_ITEM_SCHEMA, INVOICE_SCHEMA
from tillstream.sources.landing import LandingFolder
from tillstream.sources.topics import (
    ARRIVAL_ORDER_COLUMNS,
    POSITION_COLUMNS,
    FolderTopic,
    KafkaTopic,
    StartingOffsets,
    decode_key,
    build_source_headers,
)
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import MERGE_SUM, KeyedTable, SnapshotTable
from tillstream.streaming.runner import Run
from tillstream.streaming.sinks import (
    BatchId,
    BatchSink,
    MultiTableSink,
    FanoutSink,
    FileSink,
    Sink,
    Transform,
    cached,
)

ROUTES = ("deliveries", "loyalty", "dead-letters", "other")


def start_invoice_decoder(records: DataFrame, table: Sink, run: Run) -> StreamingQuery:
    """Store every record of a JSON invoice topic as a typed row with its topic position."""
    invoices_df = decode_invoice(records).select(
        *POSITION_COLUMNS, "broken", *INVOICE_SCHEMA.names
    )
    return run.start("decode-invoices", invoices_df, table)


def start_invoice_tail(
    topic: FolderTopic | KafkaTopic,
    table: Sink,
    run: Run,
    start: StartingOffsets = "latest",
) -> StreamingQuery:
    """Log the number and total of each invoice on a topic, from the latest offsets by default."""
    query_name = "invoice-tail"
    fields = ["InvoiceNumber", "TotalAmount"]
    invoices_df = decode_invoice(topic.subscribe(run.home(query_name), start), fields)
    return run.start(
        query_name, invoices_df.select(*POSITION_COLUMNS, "appended_at", *fields), table
    )


def decoded_table(path: SharedPath) -> FileSink:
    """Return a sink with valid items under ``broken=false`` and the rest under ``broken=true``.

    Both partitions are written in a single pass and committed atomically for each batch.
    """
    return FileSink(path, partition_by=["broken"])


def start_avro_decoder(
    records: DataFrame, table: Sink, schema: AvroSchema, run: Run
) -> StreamingQuery:
    """Store valid Avro items as typed rows, and keep the raw payloads of malformed records."""
    return run.start(
        "decode-avro",
        _select_fields_or_raw(decode_avro(records, schema), schema.names),
        table,
    )


def start_csv_decoder(records: DataFrame, table: Sink, run: Run) -> StreamingQuery:
    """Store valid CSV items as typed rows, and keep the raw payloads of malformed records."""
    return run.start(
        "decode-csv",
        _select_fields_or_raw(decode_csv(records), FLAT_ITEM_SCHEMA.names),
        table,
    )


def start_quarantine(
    records: DataFrame, accepted: BatchSink, quarantine: BatchSink, run: Run
) -> StreamingQuery:
    """Store valid invoices as typed rows; quarantine the rest with their payload and reason."""
    is_valid = col("verdict") == "ok"
    common_columns = [*POSITION_COLUMNS, "verdict", "value_bytes"]
    validated_df = (
        quality.with_verdict(records)
        .withColumn("value_bytes", length("msg_value"))
        .select(
            *common_columns,
            *INVOICE_SCHEMA.names,
            _payload_when(~is_valid, "msg_value"),
        )
    )
    sink = FanoutSink(
        (
            _filter_and_select(is_valid, *common_columns, *INVOICE_SCHEMA.names),
            accepted,
        ),
        (
            _filter_and_select(
                ~is_valid, *common_columns, "InvoiceNumber", "msg_value"
            ),
            quarantine,
        ),
    )
    return run.start("quarantine", validated_df, sink)


def start_drift_repair(records: DataFrame, table: Sink, run: Run) -> StreamingQuery:
    """Store each invoice's total and item count, coerced to the declared types."""
    return run.start("drift-repair", quality.repair_drift(records), table)


def till_table(path: SharedPath) -> KeyedTable:
    return KeyedTable(path, TILL_KEY)


def start_clock_audit(
    invoices: DataFrame, tills: KeyedTable, run: Run
) -> StreamingQuery:
    """Maintain per-till counts of invoices with an unreliable event time."""
    return run.start(
        "clock-audit", quality.summarize_clock_faults(invoices), tills, "update"
    )


def save_inferred_schema(lines: DataFrame, fields: SnapshotTable) -> DataFrame:
    """Infer the type of every field in JSON Lines data, save the result as a table and return it.

    Later runs can build a schema for the columns they need with ``json_schema.build_schema``.
    """
    fields.write(json_schema.infer_field_types(lines, "line_text"))
    return fields.read().select("field_path", "field_type")


def start_rekey(
    records: DataFrame, topic: FolderTopic | KafkaTopic, run: Run, partitions: int = 4
) -> StreamingQuery:
    """Republish each invoice unchanged, keyed by card number and in arrival order per card.

    ``partitions`` applies only on the first run, so a card always maps to the same partition.
    """
    query_name = "rekey"
    card_no = col("CustomerCardNo")
    partitions = (run.home(query_name) / "partitions.json").remember(lambda: partitions)
    partition_hash = when(card_no.isNull(), F.hash(*POSITION_COLUMNS)).otherwise(
        F.hash(card_no)
    )
    keyed_df = decode_invoice(records, ["CustomerCardNo"]).select(
        card_no.alias("key"),
        col("msg_value").alias("value"),
        pmod(partition_hash, lit(partitions)).alias("partition"),
        *ARRIVAL_ORDER_COLUMNS,
    )

    def publish(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            topic.write_in_order(batch_df, ARRIVAL_ORDER_COLUMNS, batch_id)

    return run.start(query_name, keyed_df, MultiTableSink(publish, last=topic))


def start_router(
    records: DataFrame, topics: Mapping[str, BatchSink], run: Run
) -> StreamingQuery:
    """Forward each invoice record unchanged to every matching topic in ``ROUTES``."""
    is_delivery = col("DeliveryType").eqNullSafe("HOME-DELIVERY")
    is_member = col("CustomerType").eqNullSafe("PRIME")
    is_malformed = col("broken")
    route_conditions = dict(
        zip(
            ROUTES,
            [
                is_delivery,
                is_member,
                is_malformed,
                ~(is_delivery | is_member | is_malformed),
            ],
        )
    )
    routed_df = decode_invoice(
        records, ["InvoiceNumber", "DeliveryType", "CustomerType"]
    ).select(
        col("InvoiceNumber").alias("key"),
        col("msg_value").alias("value"),
        build_source_headers(),
        *[condition.alias(route) for route, condition in route_conditions.items()],
    )
    branches = [
        (_filter_and_select(col(route), "key", "value", "headers"), topics[route])
        for route in ROUTES
    ]
    return run.start("router", routed_df, FanoutSink(*branches))


def ledger_table(path: SharedPath) -> KeyedTable:
    """Return a table with one row per file. Metrics are summed, so a file may span batches."""
    return KeyedTable(path, ["file_name"], MERGE_SUM)


def start_ledger(
    landing: LandingFolder,
    ledger: KeyedTable,
    broken_lines: BatchSink,
    run: Run,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Record a summary of each ingested file, and store lines that fail to parse as invoices."""
    lines_df = quality.decode_file_lines(landing.read_stream(files_per_batch))
    sink = FanoutSink(
        (_filter_and_select(col("broken"), "file_name", "line_text"), broken_lines),
        (quality.file_summaries, ledger),
    )
    pruned_df = lines_df.withColumn(
        "line_text", _payload_when(col("broken"), "line_text")
    )
    return run.start("file-ledger", pruned_df, landing.cleared_after(sink))


def _select_fields_or_raw(decoded_df: DataFrame, fields: list[str]) -> DataFrame:
    """Select each record's position and key, plus its fields or, if malformed, its raw payload."""
    is_malformed = col("broken")
    return decoded_df.select(
        *POSITION_COLUMNS,
        decode_key(),
        is_malformed,
        *fields,
        _payload_when(is_malformed, "msg_value"),
    )


def _payload_when(condition: Column, payload_col: str) -> Column:
    """Return the raw payload where ``condition`` is true, and null otherwise."""
    return when(condition, col(payload_col)).alias(payload_col)


def _filter_and_select(condition: Column, *columns: str) -> Transform:
    return lambda df: df.filter(condition).select(*columns)
