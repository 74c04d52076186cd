"""Streaming jobs that join and reconcile invoices with card terminal payments."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.avro_codec import AvroSchema, to_avro
from tillstream.functions.clock import utc_date
from tillstream.operators import payments as matching
from tillstream.operators.joins import HotKeys, join_streams
from tillstream.streaming.runner import Run
from tillstream.streaming.sinks import BatchSink, Sink, make_cached_transform_sink
from tillstream.streaming.watermarks import buffer_until_hour_complete


def start_pairing(
    invoices: DataFrame,
    payments: DataFrame,
    pairs: Sink,
    run: Run,
    hot: HotKeys = HotKeys(),
) -> StreamingQuery:
    """Join invoices to payments on invoice number, with no time bound, and append the pairs."""
    query_name = "payment-pairs"
    joined = join_streams(
        invoices.select("invoice_number", "arrival_id", "total_amount"),
        payments.select("invoice_number", "payment_id", "amount", "outcome"),
        "invoice_number",
        _pin_hot_keys(hot, run, query_name),
    )
    return run.start(query_name, joined, pairs)


def start_matching(
    invoices: DataFrame,
    payments: DataFrame,
    matches: Sink,
    run: Run,
    hot: HotKeys = HotKeys(),
) -> StreamingQuery:
    """Append each approved payment that falls within its invoice's join window."""
    query_name = "payment-matches"
    matched = matching.join_payments_within_window(
        invoices, payments, _pin_hot_keys(hot, run, query_name)
    )
    return run.start(query_name, matched, matches)


def start_unmatched_report(
    invoices: DataFrame, payments: DataFrame, report: BatchSink, run: Run
) -> StreamingQuery:
    """Report unmatched card invoices and approved payments once their join window has closed."""
    is_card_payment = col("payment_method") == "CARD"
    events = matching.union_sales_and_payments(
        invoices, payments, is_card_payment, matching.is_approved()
    )
    complete_hours = buffer_until_hour_complete(
        events, before=matching.MAX_PAYMENT_LAG, after=matching.MAX_PAYMENT_LAG
    )
    return run.start(
        "unmatched-payments",
        complete_hours,
        make_cached_transform_sink(matching.unmatched, report),
    )


def start_decline_rates(
    invoices: DataFrame, payments: DataFrame, rates: BatchSink, run: Run
) -> StreamingQuery:
    """Append each store's payment decline rate for every completed hour."""
    events = matching.union_sales_and_payments(invoices, payments)
    complete_hours = buffer_until_hour_complete(
        events, before=matching.MAX_PAYMENT_LEAD, after=matching.MAX_PAYMENT_LAG
    )
    return run.start(
        "decline-rates",
        complete_hours,
        make_cached_transform_sink(matching.decline_rates, rates),
    )


def start_payment_publisher(
    payments: DataFrame, topic: Sink, run: Run
) -> StreamingQuery:
    """Publish each payment as an Avro record with the bundled schema, keyed by invoice number."""
    avro_fields = payments.withColumns(
        {
            "invoice_ref": col("invoice_number"),
            "arrival_date": utc_date("arrived_at"),
            "amount": col("amount").try_cast("decimal(14, 2)"),
            "approved": matching.is_approved(),
        }
    )
    key = col("invoice_number")
    value = to_avro(AvroSchema.bundled("payment"))
    return run.start(
        "avro-payments",
        avro_fields.select(key.alias("key"), value.alias("value")),
        topic,
    )


def _pin_hot_keys(hot: HotKeys, run: Run, query_name: str) -> HotKeys:
    """Persist hot keys on first start and reuse them, as existing state cannot be re-salted."""
    return HotKeys(
        **(run.home(query_name) / "hot-keys.json").remember(lambda: asdict(hot))
    )
