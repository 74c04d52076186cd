"""Deduplicate resent invoices and select the latest version of each.

These operators aggregate before shuffling, so a key with millions of duplicates does not cause
skew. Rows with a null key are never treated as duplicates and are all kept.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    lag,
    min_by,
    struct,
)

from tillstream.functions.clock import shift_timestamp, slot

INVOICE_ARRIVAL_ORDER = ["arrived_at", "arrival_id"]
INVOICE_VERSION_ORDER = ["created_time", *INVOICE_ARRIVAL_ORDER]
# Merge expression that selects the latest version of an invoice stored in a struct column.
LATEST_VERSION_EXPR = (
    "max_by({0}, struct({0}.created_time, {0}.arrived_at, {0}.arrival_id))"
)


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the first row per non-null key. On a stream, use update mode to emit each once.

    ``dropDuplicates`` would keep an arbitrary row from the first batch and shuffle all duplicates
    to one task. An aggregation avoids both, but re-emits its row when a duplicate arrives later.
    Those rows are filtered out by batch timestamp, which Spark preserves when a batch is retried.
    """
    aggregated = (
        rows.filter(isnotnull(key))
        .withColumn("batch_time", current_timestamp())
        .groupBy(key)
        .agg(
            min_by(struct(*rows.columns), struct(*order)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    return aggregated.filter("is_new").select("first.*")


def with_first_arrivals(invoices: DataFrame) -> DataFrame:
    """Union the stream with a marker row holding the ``first_id`` of each new invoice number.

    State holds only invoice numbers and arrival columns, not whole invoices. Use update mode.
    """
    arrivals = invoices.select("invoice_number", *INVOICE_ARRIVAL_ORDER)
    first_arrivals = first_per_key(arrivals, "invoice_number", INVOICE_ARRIVAL_ORDER)
    markers = first_arrivals.select(col("arrival_id").alias("first_id"))
    return invoices.unionByName(markers, allowMissingColumns=True)


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Deduplicate a ``with_first_arrivals`` batch, keeping first arrivals and unnumbered invoices."""
    first_ids = rows.filter(isnotnull("first_id")).select(
        col("first_id").alias("arrival_id")
    )
    invoices = rows.filter(isnull("first_id")).drop("first_id")
    unnumbered = invoices.filter(isnull("invoice_number"))
    return unnumbered.unionByName(invoices.join(first_ids, "arrival_id", "semi"))


def select_dedup_history(invoices: DataFrame) -> DataFrame:
    """Select the invoice numbers and arrival times that ``drop_resends_within_horizon`` needs."""
    numbered = invoices.filter(isnotnull("invoice_number"))
    return numbered.select("invoice_number", col("arrived_at").alias("last_seen"))


def prune_dedup_history(history: DataFrame, horizon: timedelta) -> DataFrame:
    """Keep the latest ``last_seen`` per invoice number, dropping those too old to match a resend."""
    cutoff = history.agg(shift_timestamp(F.max("last_seen"), -horizon)).scalar()
    recent = history.filter(col("last_seen") >= cutoff)
    return recent.groupBy("invoice_number").agg(F.max("last_seen").alias("last_seen"))


def drop_resends_within_horizon(
    invoices: DataFrame, horizon: timedelta, history: DataFrame | None = None
) -> DataFrame:
    """Drop rows that arrive at most ``horizon`` after another row with the same invoice number.

    Only the first row in a time slot of length ``horizon`` can be kept, so each invoice number is
    reduced to one row per slot before sorting. ``history`` is the output of ``prune_dedup_history``.
    """
    slots = (
        invoices.filter(isnotnull("invoice_number"))
        .groupBy("invoice_number", slot("arrived_at", horizon).alias("slot"))
        .agg(
            min_by(struct(*invoices.columns), struct(*INVOICE_ARRIVAL_ORDER)).alias(
                "first"
            ),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    if history is not None:
        slots = slots.unionByName(history, allowMissingColumns=True)
    invoice_window = Window.partitionBy("invoice_number").orderBy(
        asc_nulls_first("slot")
    )
    expires_at = shift_timestamp(lag("last_seen").over(invoice_window), horizon)
    should_keep = coalesce(col("first.arrived_at") > expires_at, isnotnull("first"))
    deduplicated = (
        slots.withColumn("passes", should_keep).filter("passes").select("first.*")
    )
    return deduplicated.unionByName(invoices.filter(isnull("invoice_number")))


def current_versions(invoices: DataFrame) -> DataFrame:
    """Return each invoice's latest version as the ``current`` struct, and its ``deliveries`` count."""
    current = expr(LATEST_VERSION_EXPR.format("current")).alias("current")
    return (
        invoices.filter(isnotnull("invoice_number"))
        .select("invoice_number", struct(*invoices.columns).alias("current"))
        .groupBy("invoice_number")
        .agg(current, count("*").alias("deliveries"))
    )
