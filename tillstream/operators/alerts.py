"""Anomaly detection: card reuse across stores, inactive tills and outlier amounts."""

from datetime import timedelta
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping,
    isnotnull,
    isnull,
    lag,
    lit,
    ln,
    sequence,
    stddev_pop,
    timestamp_millis,
    try_divide,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from tillstream.functions import silences
from tillstream.functions.clock import DAY, floor_div, micros, shift_timestamp, slot
from tillstream.functions.text import is_non_empty
from tillstream.operators.joins import lookup
from tillstream.streaming.combine import pre_aggregate
from tillstream.streaming.watermarks import END_OF_INPUT, timely, apply_watermark

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(silences)

CARD_REUSE_WINDOW = timedelta(minutes=10)
SILENCE_THRESHOLD = timedelta(hours=2)
TILL_KEY = ["store_id", "pos_id"]

_CARD_USE_KEY = ["customer_card_no", "store_id", "event_time"]


def filter_card_uses(invoices: DataFrame) -> DataFrame:
    """Return the on-time invoices that have both a card number and a store ID."""
    uses = apply_watermark(
        timely(invoices, is_non_empty("customer_card_no") & isnotnull("store_id"))
    )
    return uses.select("arrival_id", *_CARD_USE_KEY)


def card_reuse(uses: DataFrame, span: timedelta = CARD_REUSE_WINDOW) -> DataFrame:
    """Return the due card uses whose card was used in another store within the preceding ``span``.

    ``uses`` is the output of ``buffer_until_hour_complete``. To avoid a self-join, ``partners`` is
    the card's use count in the lookback window minus its count in the same store, each computed as
    the difference of two running counts. Identical uses are pre-aggregated, and each card's uses
    are partitioned into time buckets that overlap the previous bucket by ``span``.
    """
    span_micros = micros(span)
    bucket_micros = 6 * micros(span)
    time = col("time")
    use_counts = uses.groupBy(*_CARD_USE_KEY).agg(
        count_distinct("arrival_id").alias("uses")
    )
    bucketed = use_counts.withColumn("time", unix_micros("event_time")).withColumn(
        "stretch",
        explode(
            sequence(
                floor_div(time, bucket_micros),
                floor_div(time + span_micros, bucket_micros),
            )
        ),
    )
    partition_keys = ["customer_card_no", "stretch"]

    def running_window(offset: int, *extra_keys: str):
        window = Window.partitionBy(*partition_keys, *extra_keys).orderBy(time)
        return window.rangeBetween(Window.unboundedPreceding, offset)

    def count_uses_in_span(*extra_keys: str) -> Column:
        count_before_span = F.sum("uses").over(
            running_window(-span_micros - 1, *extra_keys)
        )
        return F.sum("uses").over(running_window(0, *extra_keys)) - zeroifnull(
            count_before_span
        )

    # The latest use in another store is the one just before the card last changed stores.
    card_window = Window.partitionBy(*partition_keys).orderBy(time, "store_id")
    store_changed = lag("store_id").over(card_window) != col("store_id")
    suspicious = (
        bucketed.withColumn(
            "left_at", when(store_changed, lag("event_time").over(card_window))
        )
        .withColumns(
            {
                "last_partner_time": F.max("left_at").over(running_window(0)),
                "all": count_uses_in_span(),
            }
        )
        .withColumn("partners", col("all") - count_uses_in_span("store_id"))
        .where(
            (col("partners") > 0) & (col("stretch") == floor_div(time, bucket_micros))
        )
        .select(*_CARD_USE_KEY, "partners", "last_partner_time")
    )
    return (
        uses.where("is_due")
        .join(suspicious, _CARD_USE_KEY)
        .select("arrival_id", *suspicious.columns)
    )


def detect_till_silences(
    invoices: DataFrame, silence: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Return a stream of alerts for tills that are inactive for longer than ``silence``.

    An alert is emitted on state timeout with a null ``resumed_at``, and again with it set when the
    till resumes. Timeouts triggered only by the end of the input are flagged ``at_end``.

    A gap that long cannot fit inside a time slot of length ``silence``, so only the first and last
    sale of each slot are passed to the stateful operator.
    """
    event_millis = unix_millis("event_time")
    sales = timely(invoices, isnotnull("store_id") & isnotnull("pos_id")).select(
        *TILL_KEY,
        slot("event_time", silence).alias("slot"),
        event_millis.alias("first"),
        event_millis.alias("last"),
    )
    slot_bounds = pre_aggregate(sales, first="min", last="max")
    alerts = (
        apply_watermark(
            slot_bounds.withColumn("event_time", timestamp_millis("last")).drop("slot")
        )
        .groupBy(*TILL_KEY)
        .applyInPandasWithState(
            partial(silences.watch_till, silence=micros(silence) // 1000),
            silences.ALERTS,
            silences.STATE,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    is_end_of_input = timestamp_millis("raised_at") > lit(END_OF_INPUT - DAY)
    return alerts.select(
        *TILL_KEY,
        timestamp_millis("since").alias("silent_since"),
        timestamp_millis("resumed").alias("resumed_at"),
        (is_end_of_input & isnull("resumed")).alias("at_end"),
    )


def filter_confirmed_silences(
    alerts: DataFrame, silence: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Filter out stored alerts that were raised only because the input ended."""
    latest_sale_time = alerts.agg(F.max("silent_since")).scalar()
    exceeds_threshold = shift_timestamp("silent_since", silence) < latest_sale_time
    return alerts.where(~col("at_end") | exceeds_threshold).drop("at_end")


def usual_amounts(history: DataFrame, min_rows: int = 30) -> DataFrame:
    """Compute the mean and standard deviation of the log amount, per store and overall.

    The overall baseline has a null ``store_id``. Stores with fewer than ``min_rows`` rows or zero
    variance are omitted and fall back to the overall baseline.
    """
    amount = col("total_amount")
    stats = (
        history.where(amount > 0)
        .rollup("store_id")
        .agg(
            avg(ln(amount)).alias("mean"),
            stddev_pop(ln(amount)).alias("deviation"),
            (F.min(amount) < F.max(amount)).alias("varies"),
            (count("*") >= min_rows).alias("enough"),
            (grouping("store_id") == 1).alias("overall"),
        )
    )
    baselines = stats.where("varies AND (overall OR (enough AND store_id IS NOT NULL))")
    return baselines.select("store_id", "mean", "deviation")


def score_amounts(
    invoices: DataFrame, baselines: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Compute the log-scale z-score of each positive amount against the ``usual_amounts`` baselines."""
    overall = baselines.where(isnull("store_id")).first() or {
        "mean": None,
        "deviation": None,
    }
    mean, stddev = (
        coalesce(name, lit(overall[name])) for name in ("mean", "deviation")
    )
    z_score = try_divide(ln("total_amount") - mean, stddev)
    positive_amounts = invoices.where("total_amount > 0").select(
        "arrival_id", "store_id", "total_amount"
    )
    return lookup(positive_amounts, baselines, "store_id").select(
        *positive_amounts.columns,
        z_score.alias("score"),
        coalesce(F.abs(z_score) > threshold, lit(False)).alias("unusual"),
    )
