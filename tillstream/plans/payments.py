"""Plans that join the invoice stream with the card payment stream."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import payments as jobs
from tillstream.operators.joins import find_hot_keys
from tillstream.operators.payments import find_hot_invoice_numbers, compute_settlement
from tillstream.sources.feeds import read_feed
from tillstream.sources.replay import Replay
from tillstream.storage.tables import AppendTable
from tillstream.streaming.sinks import FileSink

_SALE_COLUMNS = [
    "arrival_id",
    "arrived_at",
    "invoice_number",
    "created_time",
    "store_id",
    "payment_method",
    "total_amount",
]


def join_invoices_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the invoice and payment streams on invoice number, with no time bound.

    Provides a full audit trail of payment attempts for disputes. Either side may arrive first with
    any delay, so state is never evicted. Duplicate invoices and payments produce additional rows.
    """
    with Replay(spark, data_dir) as replay:
        pairs_sink = FileSink(replay.output("pairs"))
        hot_keys = find_hot_keys(
            replay.table("invoices"), replay.table("payments"), "invoice_number"
        )
        replay.play(
            jobs.start_pairing, *_read_streams(replay), pairs_sink, hot=hot_keys
        )
        return pairs_sink.read()


def join_payments_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invoices to approved payments made from 5 minutes before to 15 minutes after the sale.

    The time bound lets the job evict old state, so it can run indefinitely. Only timely rows are
    joined, payments are deduplicated, and ``wait_seconds`` is the time from sale to payment.
    """
    with Replay(spark, data_dir) as replay:
        matches_sink = FileSink(replay.output("matches"))
        hot_keys = find_hot_invoice_numbers(
            replay.table("invoices"), replay.table("payments")
        )
        replay.play(
            jobs.start_matching,
            *_read_streams(replay, ordered=True),
            matches_sink,
            hot=hot_keys
        )
        return matches_sink.read()


def unmatched_invoices_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card invoices and approved payments with no match within the join window.

    These indicate unpaid sales or charges without a sale. Each unmatched timely row is reported
    once, when a match can no longer arrive. Amounts are not compared.
    """
    with Replay(spark, data_dir) as replay:
        unmatched_table = AppendTable(replay.output("unmatched"))
        replay.play(
            jobs.start_unmatched_report,
            *_read_streams(replay, closing=True),
            unmatched_table
        )
        return unmatched_table.read()


def decline_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly card decline rate for each store.

    A spike suggests a faulty terminal. A timely payment counts once in the hour and store of each
    timely invoice it matches within the join window.
    """
    with Replay(spark, data_dir) as replay:
        rates_table = AppendTable(replay.output("decline-rates"))
        replay.play(
            jobs.start_decline_rates, *_read_streams(replay, closing=True), rates_table
        )
        return rates_table.read()


def payment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each card invoice as settled, unpaid, underpaid or overcharged.

    Approved charges are summed, so split payments settle an invoice and double charges are flagged.
    The amount due comes from the latest invoice version; charges without one are 'not_billed'.
    """
    invoices_df = read_feed(spark, data_dir, "invoices")
    return compute_settlement(invoices_df, read_feed(spark, data_dir, "payments"))


def _read_streams(replay: Replay, **options: bool) -> tuple[DataFrame, DataFrame]:
    return replay.stream("invoices", *_SALE_COLUMNS, **options), replay.stream(
        "payments", **options
    )
