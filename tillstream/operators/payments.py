"""Match invoices with card payments made around the time of sale.

The join key always includes a time bucket, so a heavily reused invoice number is spread across
many tasks and is only compared with payments close in time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    unix_micros,
    when,
    zeroifnull,
)

from tillstream.functions.clock import HOUR, hour_start, shift_timestamp, slot
from tillstream.operators.dedup import INVOICE_VERSION_ORDER, current_versions
from tillstream.operators.joins import HotKeys, find_hot_keys, join_streams
from tillstream.streaming.combine import pre_aggregate
from tillstream.streaming.watermarks import timely, apply_watermark

# A payment matches an invoice if it is made at most this long before or after the sale.
MAX_PAYMENT_LEAD = timedelta(minutes=5)
MAX_PAYMENT_LAG = timedelta(minutes=15)
MATCH_WINDOW = MAX_PAYMENT_LEAD + MAX_PAYMENT_LAG


def is_approved() -> Column:
    return col("outcome") == "APPROVED"


def join_payments_within_window(
    invoices: DataFrame, payments: DataFrame, hot_keys: HotKeys = HotKeys()
) -> DataFrame:
    """Join on-time invoices with on-time, approved payments within the match window.

    On streams, the watermarks and the range condition let Spark evict state on both sides.
    ``hot_keys`` comes from ``find_hot_invoice_numbers`` and handles skew that hourly buckets don't.
    """
    sales = apply_watermark(timely(invoices, isnotnull("invoice_number"))).select(
        "invoice_number",
        slot("event_time", HOUR).alias("slot"),
        "event_time",
        "arrival_id",
        "store_id",
    )
    approved = timely(
        payments, is_approved() & isnotnull("invoice_number"), col("paid_at")
    )
    charges = approved.select(
        "invoice_number", col("event_time").alias("paid_at"), "payment_id", "amount"
    )
    sale_slots = sequence(
        slot(shift_timestamp("paid_at", -MAX_PAYMENT_LAG), HOUR),
        slot(shift_timestamp("paid_at", MAX_PAYMENT_LEAD), HOUR),
    )
    deduped_charges = (
        apply_watermark(pre_aggregate(charges), "paid_at")
        .dropDuplicates(["payment_id", "paid_at"])
        .withColumn("slot", explode(sale_slots))
    )
    sold_at = col("event_time")
    wait_seconds = (unix_micros("paid_at") - unix_micros(sold_at)) / 1e6
    return (
        join_streams(sales, deduped_charges, "invoice_number", hot_keys, also=["slot"])
        .filter(
            col("paid_at").between(
                sold_at - lit(MAX_PAYMENT_LEAD), sold_at + lit(MAX_PAYMENT_LAG)
            )
        )
        .select(
            "arrival_id",
            "payment_id",
            "invoice_number",
            "store_id",
            "amount",
            wait_seconds.alias("wait_seconds"),
        )
    )


def find_hot_invoice_numbers(invoices: DataFrame, payments: DataFrame) -> HotKeys:
    """Find invoice numbers for which a single hour holds a large share of either stored feed."""

    def bucket_by_hour(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.select(
            "invoice_number", slot("event_time", HOUR).alias("slot"), *extra_cols
        )

    sales = bucket_by_hour(timely(invoices))
    charges = bucket_by_hour(
        timely(payments, is_approved(), col("paid_at")), "payment_id"
    )
    return find_hot_keys(sales, pre_aggregate(charges), "invoice_number", also=["slot"])


def union_sales_and_payments(
    invoices: DataFrame,
    payments: DataFrame,
    invoice_filter: Column | None = None,
    payment_filter: Column | None = None,
) -> DataFrame:
    """Union the on-time rows of both feeds into one schema. The slower feed sets the watermark."""
    common_cols = ["event_time", "invoice_number"]
    sales = apply_watermark(timely(invoices, invoice_filter)).select(
        lit("invoice").alias("feed"),
        col("arrival_id").alias("row_id"),
        col("total_amount").alias("amount"),
        "store_id",
        *common_cols,
    )
    charges = apply_watermark(timely(payments, payment_filter, col("paid_at"))).select(
        lit("payment").alias("feed"),
        col("payment_id").alias("row_id"),
        "amount",
        "outcome",
        *common_cols,
    )
    return sales.unionByName(charges, allowMissingColumns=True)


def unmatched(events: DataFrame) -> DataFrame:
    """Return the due invoices and payments from ``buffer_until_hour_complete`` that have no match.

    A row's match window covers the end of one slot and the start of the next. The other side's
    first and last timestamp per slot are therefore enough, and no row pairs are materialized.
    """
    is_sale = col("feed") == "invoice"
    due_events = events.filter("is_due").withColumns(
        {
            "seeks_sale": ~is_sale,
            "earliest": when(
                is_sale, shift_timestamp("event_time", -MAX_PAYMENT_LEAD)
            ).otherwise(shift_timestamp("event_time", -MAX_PAYMENT_LAG)),
        }
    )
    time_ranges = _bucket_time_ranges(events.withColumn("is_sale", is_sale), "is_sale")
    join_condition = _overlaps_match_window() & (col("seeks_sale") == col("is_sale"))
    unmatched_events = due_events.filter(isnotnull("invoice_number")).join(
        time_ranges, join_condition, "left_anti"
    )
    return unmatched_events.union(due_events.filter(isnull("invoice_number"))).select(
        col("feed").alias("side"), "row_id", "invoice_number", "event_time", "amount"
    )


def decline_rates(events: DataFrame) -> DataFrame:
    """Count matched payment attempts and compute their decline rate per store and due hour.

    ``events`` is the output of ``buffer_until_hour_complete``.
    """
    attempts = (
        events.filter("feed = 'payment'")
        .withColumn("earliest", shift_timestamp("event_time", -MAX_PAYMENT_LAG))
        .select("row_id", "invoice_number", "outcome", "earliest")
        .distinct()
    )
    sale_ranges = _bucket_time_ranges(
        events.filter("feed = 'invoice' AND is_due"), "store_id"
    )
    matched = attempts.filter(isnotnull("invoice_number")).join(
        sale_ranges, _overlaps_match_window()
    )
    declined_count = count_if(col("outcome") == "DECLINED")
    return (
        matched.select(
            hour_start("first").alias("hour_start"), "store_id", "row_id", "outcome"
        )
        .distinct()
        .groupBy("hour_start", "store_id")
        .agg(count("*").alias("attempts"), declined_count.alias("declined"))
        .withColumn("decline_rate", col("declined") / col("attempts"))
    )


def compute_settlement(
    invoices: DataFrame, payments: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile the amounts ``due`` by card and ``paid`` per invoice number, regardless of timing.

    Both sides are reduced to one row per invoice number first, so duplicates can't fan out the join.
    """
    invoice_versions = invoices.select(
        "invoice_number", *INVOICE_VERSION_ORDER, "payment_method", "total_amount"
    )
    billed = (
        current_versions(invoice_versions)
        .filter(col("current.payment_method") == "CARD")
        .select("invoice_number", zeroifnull("current.total_amount").alias("due"))
    )
    charged = (
        payments.filter(is_approved() & isnotnull("invoice_number"))
        .select("invoice_number", "payment_id", "amount")
        .distinct()
        .groupBy("invoice_number")
        .agg(F.sum(zeroifnull("amount")).alias("paid"), count("*").alias("charges"))
    )
    overpayment = col("paid") - col("due")
    finding = (
        when(isnull("due"), "not_billed")
        .when(isnull("paid"), "unpaid")
        .when(overpayment < -tolerance, "short")
        .when(overpayment > tolerance, "overcharged")
        .otherwise("settled")
    )
    joined = billed.join(charged, "invoice_number", "full")
    return joined.withColumn("finding", finding).fillna(0, "charges")


def _bucket_time_ranges(events: DataFrame, group_col: str) -> DataFrame:
    """Return the first and last event time per invoice number, ``group_col`` and slot.

    Each range is emitted for its own slot and the previous one. Slots are ``MATCH_WINDOW`` long,
    which divides an hour evenly.
    """
    return (
        events.filter(isnotnull("invoice_number"))
        .withColumn("slot", slot("event_time", MATCH_WINDOW))
        .groupBy(col("invoice_number").alias("number"), group_col, "slot")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn("slot", explode(array(col("slot") - 1, "slot")))
    )


def _overlaps_match_window() -> Column:
    """Check if a ``_bucket_time_ranges`` row overlaps the ``MATCH_WINDOW`` starting at ``earliest``."""
    return (
        (col("invoice_number") == col("number"))
        & (slot("earliest", MATCH_WINDOW) == col("slot"))
        & (col("last") >= col("earliest"))
        & (col("first") <= shift_timestamp("earliest", MATCH_WINDOW))
    )
