"""Event-time sales windows. On a stream, each window is emitted once and its state is evicted."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, session_window, struct, when

from tillstream.functions.clock import (
    HOUR,
    MAX_DELAY,
    MAX_LEAD,
    event_time,
    hour_start,
    format_interval,
    is_on_time,
    shift_timestamp,
    slot,
    utc_date,
)
from tillstream.functions.text import is_non_empty
from tillstream.streaming.watermarks import timely, apply_watermark

# Selects the (peak_hour, peak_invoices) struct with the most invoices, or the earliest on ties.
PEAK_HOUR_EXPR = "max_by({0}, struct({0}.peak_invoices, -{0}.peak_hour))"


def sales_aggregates() -> list[Column]:
    return [count("*").alias("invoice_count"), F.sum("total_amount").alias("revenue")]


def aggregate_store_sales(
    invoices: DataFrame, duration: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Aggregate on-time sales per store in tumbling windows, or sliding if ``slide`` is given."""
    window = F.window(
        "event_time", format_interval(duration), format_interval(slide or duration)
    )
    aggregates = [*sales_aggregates(), avg("total_amount").alias("mean_amount")]
    totals = (
        apply_watermark(timely(invoices)).groupBy(window, "store_id").agg(*aggregates)
    )
    return totals.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *totals.drop("window").columns,
    )


def card_sessions(
    invoices: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each card's on-time invoices, with at most ``gap`` between consecutive ones."""
    card_invoices = apply_watermark(timely(invoices, is_non_empty("customer_card_no")))
    sessions = card_invoices.groupBy(
        "customer_card_no", session_window("event_time", format_interval(gap))
    )
    return sessions.agg(*sales_aggregates()).select(
        "customer_card_no",
        col("session_window.start").alias("session_start"),
        col("session_window.end").alias("session_end"),
        "invoice_count",
        "revenue",
    )


def closed_hours(
    invoices: DataFrame, watermark_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Aggregate hourly store totals, accepting late rows until the watermark passes their hour.

    Rows with an event time too far ahead of their arrival are dropped, since a single one would
    advance the watermark and close windows for all stores.
    """
    valid_df = invoices.withColumn("event_time", event_time()).filter(
        col("event_time") <= shift_timestamp("arrived_at", MAX_LEAD)
    )
    return (
        valid_df.withWatermark("event_time", format_interval(watermark_delay))
        .groupBy(F.window("event_time", format_interval(HOUR)), "store_id")
        .agg(*sales_aggregates())
        .select(
            col("window.start").alias("hour_start"),
            "store_id",
            "invoice_count",
            "revenue",
        )
    )


def roll_up_days(hours: DataFrame) -> DataFrame:
    """Roll up hourly ``aggregate_store_sales`` rows by day, with the busiest hour as ``peak``."""
    peak = struct(
        (slot("window_start", HOUR) % 24).cast("int").alias("peak_hour"),
        col("invoice_count").alias("peak_invoices"),
    )
    return (
        hours.withColumn("peak", peak)
        .groupBy(utc_date("window_start").alias("sale_date"), "store_id")
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("active_hours"),
            expr(PEAK_HOUR_EXPR.format("peak")).alias("peak"),
        )
    )


def with_punctuality(invoices: DataFrame) -> DataFrame:
    """Add ``punctuality``: 'timely', 'late', or 'implausible' for a null or future event time."""
    event_ts = event_time()
    status = when(is_on_time(event_ts), "timely").when(
        event_ts < col("arrived_at"), "late"
    )
    return invoices.withColumn("punctuality", status.otherwise("implausible"))


def aggregate_hourly_sales(invoices: DataFrame) -> DataFrame:
    """Aggregate sales by event-time hour and store, without filtering any rows."""
    hour = hour_start(event_time()).alias("hour_start")
    return invoices.groupBy(hour, "store_id").agg(*sales_aggregates())
