"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    unix_date,
    unix_millis,
)

from tillstream.functions.clock import MAX_DELAY, event_time, micros, utc_date
from tillstream.functions.text import is_non_empty
from tillstream.operators.flatten import line_items

# HyperLogLog with 2^13 registers: at most 8 KiB per sketch and a standard error of 1.2 percent.
_HLL_LG_CONFIG_K = 13
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def estimate_distinct_cards(invoices: DataFrame) -> DataFrame:
    """Count invoices with a card and estimate the distinct cards per day and store."""
    return (
        _filter_card_uses(invoices)
        .groupBy("sale_date", "store_id")
        .agg(
            count("*").alias("invoice_count"),
            _estimate_cardinality(_card_sketch()).alias("cards"),
        )
    )


def build_daily_reach_sketches(invoices: DataFrame) -> DataFrame:
    """Count line items and build an HLL sketch of the purchasing cards per item and day."""
    return (
        line_items(_filter_card_uses(invoices), "item_code")
        .filter(isnotnull("item_code"))
        .groupBy("item_code", "sale_date")
        .agg(count("*").alias("item_rows"), _card_sketch().alias("card_sketch"))
    )


def estimate_item_reach(
    daily: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge the output of ``build_daily_reach_sketches`` per item over an inclusive date range."""
    distinct_cards = _estimate_cardinality(hll_union_agg("card_sketch")).alias("cards")
    by_item = daily.filter(col("sale_date").between(start_date, end_date)).groupBy(
        "item_code"
    )
    return by_item.agg(F.sum("item_rows").alias("item_rows"), distinct_cards)


def rolling_item_reach(daily: DataFrame, days: int = 7) -> DataFrame:
    """Merge the output of ``build_daily_reach_sketches`` over a trailing ``days``-day window."""
    trailing_window = (
        Window.partitionBy("item_code")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(1 - days, 0)
    )
    merged = daily.select(
        "item_code",
        "sale_date",
        F.sum("item_rows").over(trailing_window).alias("item_rows"),
        hll_union_agg("card_sketch").over(trailing_window).alias("cards"),
    )
    return merged.withColumn("cards", _estimate_cardinality(col("cards")))


def basket_quantiles(invoices: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each store's invoice totals."""
    quantiles = _quantiles(col("total_amount"), p50=0.5, p90=0.9, p99=0.99)
    valid_df = invoices.filter(isnotnull("total_amount"))
    return valid_df.groupBy("store_id").agg(
        count("*").alias("invoice_count"), *quantiles
    )


def summarize_arrival_lags(invoices: DataFrame) -> DataFrame:
    """Summarize the till-to-collector latency in milliseconds per arrival date."""
    lag_ms = unix_millis("arrived_at") - col("created_time")
    return (
        invoices.filter(event_time().isNotNull())
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("invoice_count"),
            count_if(lag_ms > micros(MAX_DELAY) // 1000).alias("late"),
            count_if(lag_ms < 0).alias("ahead"),
            *_quantiles(lag_ms, p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
        )
    )


def _filter_card_uses(invoices: DataFrame) -> DataFrame:
    dated_df = invoices.withColumn("sale_date", utc_date(event_time()))
    return dated_df.filter(isnotnull("sale_date") & is_non_empty("customer_card_no"))


def _card_sketch() -> Column:
    return hll_sketch_agg("customer_card_no", _HLL_LG_CONFIG_K)


def _estimate_cardinality(sketch: Column) -> Column:
    # The self-union makes the estimate depend only on the registers, not on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _quantiles(value: Column, **probabilities: float) -> list[Column]:
    """Return one column per quantile. Spark evaluates the shared aggregate only once."""
    percentiles = percentile_approx(
        value, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [percentiles[index].alias(name) for index, name in enumerate(probabilities)]
