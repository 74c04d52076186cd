"""Loyalty points: per-invoice notifications and per-card running balances."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    session_window,
    shiftright,
    transform,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import TimestampType

from tillstream.functions import balances
from tillstream.functions.clock import floor_div, format_interval
from tillstream.functions.json_codec import to_json_object, parse_object
from tillstream.operators.decode import decode_invoice, decode_json
from tillstream.schemas import (
    BALANCE_SCHEMA,
    DOUBLE,
    INVOICE_SCHEMA,
    LONG,
    NOTIFICATION_SCHEMA,
    STRING,
    prune_schema,
    record,
)
from tillstream.sources.topics import (
    ARRIVAL_ORDER_COLUMNS,
    POSITION_COLUMNS,
    headers,
    decode_key,
    get_latest_per_key,
    build_source_headers,
)

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(balances)

# Points earned per currency unit.
POINTS_RATE = 0.2
POINTS_PER_LEVEL = 1000
BALANCE_TTL = timedelta(days=7)

CARD = "CustomerCardNo"
REWARD_FIELDS = ["CustomerType", CARD, "TotalValue"]
SHORT_NOTIFICATION_FIELDS = [CARD, "TotalAmount", "EarnedLoyaltyPoints"]

PORTABLE_STATE_SCHEMA = record(
    **{CARD: STRING},
    partition_id=LONG,
    TotalPurchase=DOUBLE,
    AggregatedRewards=LONG,
    as_of=TimestampType(),
    last_offset=LONG,
)
PORTABLE_STATE_AGGREGATES = dict(
    zip(PORTABLE_STATE_SCHEMA.names[2:], ["sum", "sum", "max", "max"])
)

CHUNK_KEY = [CARD, "batch", "stretch"]
# A chunk (the ``stretch`` column) has at most 2^15 items.
_CHUNK_BITS = 15
_SO_FAR = (Window.unboundedPreceding, 0)
_EARLIER = (Window.unboundedPreceding, -1)


def item_points(value: Column) -> Column:
    """Return an item's points, truncated toward zero; null if an implausible price overflows 32 bits."""
    return (value * POINTS_RATE).try_cast("int")


def is_member() -> Column:
    return col("CustomerType") == "PRIME"


def card_items(items: DataFrame) -> DataFrame:
    """Filter to items that earn points: member purchases with a card number."""
    return items.where(is_member() & isnotnull(CARD))


def notifications(
    records: DataFrame, fields: Sequence[str] = tuple(SHORT_NOTIFICATION_FIELDS)
) -> DataFrame:
    """Apply ``build_points_notifications`` to a topic of JSON invoices.

    Uses only projections, avoiding the generator in ``decode_invoice``, so that it can also run
    under the continuous trigger.
    """
    invoice = parse_object(
        col("msg_value"), prune_schema(INVOICE_SCHEMA, NOTIFICATION_SCHEMA.names)
    )
    decoded = records.select(*POSITION_COLUMNS, invoice.alias("invoice"))
    return build_points_notifications(
        decoded.select(*POSITION_COLUMNS, "invoice.*"), fields
    )


def build_points_notifications(invoices: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build one record per decoded invoice, keyed by invoice number, with ``fields`` as JSON.

    These points are informational and are not truncated. A malformed invoice yields a null key
    and ``{}``. Headers identify the source record so that consumers can deduplicate.
    """
    with_points = invoices.withColumn(
        "EarnedLoyaltyPoints", col("TotalAmount") * POINTS_RATE
    )
    return with_points.select(
        col("InvoiceNumber").alias("key"),
        to_json_object(*fields).alias("value"),
        build_source_headers(),
    )


def aggregate_rewards(items: DataFrame) -> DataFrame:
    """Sum members' purchases and points per card, with the latest append time as ``as_of``."""
    as_of = F.max("appended_at").alias("as_of")
    return items.where(is_member()).groupBy(CARD).agg(*_balance_aggregates(), as_of)


def aggregate_portable_rewards(
    items: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Compute ``aggregate_rewards`` on a stream, with state that can be migrated to another query.

    Besides the card rows, the state has one row per topic partition with the latest timestamp and
    offset read. ``initial_state`` is a stream of such state rows to bootstrap from.
    """
    is_card_flags = when(is_member(), lit([True, False])).otherwise(lit([False]))
    is_card = col("is_card")
    deltas = items.withColumn("is_card", explode(is_card_flags)).select(
        when(is_card, col(CARD)).alias(CARD),
        when(~is_card, col("partition_id")).alias("partition_id"),
        when(is_card, col("TotalValue")).alias("TotalPurchase"),
        when(is_card, item_points(col("TotalValue")).cast(LONG)).alias(
            "AggregatedRewards"
        ),
        col("appended_at").alias("as_of"),
        when(~is_card, col("msg_offset")).alias("last_offset"),
    )
    if initial_state is not None:
        # A migrated card has not changed, so its ``as_of`` stays null until its next item.
        as_of = when(isnotnull("partition_id"), col("as_of"))
        deltas = deltas.unionByName(initial_state.withColumn("as_of", as_of))
    aggregates = [
        call_function(func, col(name)).alias(name)
        for name, func in PORTABLE_STATE_AGGREGATES.items()
    ]
    # A filter on the grouping key would be pushed down and drop the offset rows from the state.
    state = deltas.groupBy(CARD, "partition_id").agg(*aggregates)
    return state.where("last_offset IS NULL AND as_of IS NOT NULL")


def balance_records(
    totals: DataFrame, fields: Sequence[str] = tuple(BALANCE_SCHEMA.names)
) -> DataFrame:
    """Serialize totals as JSON records keyed by card. The ``as_of`` header is in epoch microseconds."""
    return totals.select(
        col(CARD).alias("key"),
        to_json_object(*fields).alias("value"),
        headers(as_of=unix_micros("as_of")),
    )


def compute_invoice_rewards(records: DataFrame) -> DataFrame:
    """Return the purchase total, points and ``earns`` flag of each invoice that has a number."""
    invoices = decode_invoice(records, ["InvoiceNumber", *REWARD_FIELDS])
    item_values = col("InvoiceLineItems.TotalValue")
    return invoices.where(isnotnull("InvoiceNumber")).select(
        *ARRIVAL_ORDER_COLUMNS,
        "InvoiceNumber",
        CARD,
        (is_member() & (array_size(item_values) > 0)).alias("earns"),
        aggregate(item_values, lit(None).cast(DOUBLE), _null_safe_add).alias(
            "TotalPurchase"
        ),
        _invoice_points().alias("AggregatedRewards"),
    )


def compute_points_shortfall(records: DataFrame) -> DataFrame:
    """Compare the points announced in notifications with the points credited, per card.

    Notifications cover the full amount of every invoice, but only members are credited, with points
    truncated per item. ``not_member`` is the part of the ``shortfall`` due to non-member invoices.
    """
    invoices = decode_invoice(records, ["TotalAmount", *REWARD_FIELDS]).where(
        isnotnull(CARD)
    )
    announced = zeroifnull("TotalAmount") * POINTS_RATE
    member = is_member()
    totals = invoices.groupBy(CARD).agg(
        F.sum(announced).alias("announced"),
        F.sum(zeroifnull(when(member, _invoice_points()))).alias("credited"),
        F.sum(when(member, 0.0).otherwise(announced)).alias("not_member"),
    )
    return totals.withColumn("shortfall", col("announced") - col("credited"))


def aggregate_invoice_rewards(invoices: DataFrame) -> DataFrame:
    """Aggregate the points-earning rows of ``compute_invoice_rewards`` per card."""
    return (
        invoices.where("earns")
        .groupBy(CARD)
        .agg(
            count("*").alias("invoice_count"),
            *[F.sum(name).alias(name) for name in BALANCE_SCHEMA.names],
            F.max("appended_at").alias("as_of"),
        )
    )


def decode_balance_updates(records: DataFrame) -> DataFrame:
    """Decode a balance topic. Tombstones are ``closed``; malformed or keyless records aren't ``usable``."""
    is_closed = isnull("msg_value")
    is_usable = isnotnull("msg_key") & (is_closed | ~col("broken"))
    return decode_json(records, BALANCE_SCHEMA).withColumns(
        {"closed": is_closed, "usable": is_usable}
    )


def last_balances(updates: DataFrame) -> DataFrame:
    """Return each card's latest usable row of ``decode_balance_updates``, including closed cards."""
    usable_updates = updates.where("usable").select(
        "msg_key", *ARRIVAL_ORDER_COLUMNS, *BALANCE_SCHEMA.names, "closed"
    )
    return (
        get_latest_per_key(usable_updates)
        .withColumn(CARD, decode_key())
        .drop("msg_key")
    )


def sessionize_balances(
    items: DataFrame, session_gap: timedelta = BALANCE_TTL
) -> DataFrame:
    """Aggregate each card's purchases into sessions with no gap longer than ``session_gap``.

    On a stream, a balance is emitted and evicted from state once any record moves the watermark
    past its expiry. The filter references the time column; otherwise Spark would push it below
    the watermark and only members' purchases would advance event time.
    """
    member_purchase_time = when(is_member() & isnotnull(CARD), col("appended_at"))
    return (
        items.withWatermark("appended_at", "1 millisecond")
        .where(member_purchase_time == col("appended_at"))
        .groupBy(session_window("appended_at", format_interval(session_gap)), CARD)
        .agg(
            F.min("appended_at").alias("opened_at"),
            F.max("appended_at").alias("last_at"),
            *_balance_aggregates(),
        )
        .drop("session_window")
        .fillna(0, BALANCE_SCHEMA.names)
    )


def compute_running_points(items: DataFrame) -> DataFrame:
    """Split each card's items into chunks in arrival order, with a running sum of ``points`` in each.

    Chunks come from a distributed sort, so no task has to sort all the items of a hot card.
    Their boundaries are sampled: cache or persist the result before reading it twice.
    """
    chunk_window = Window.partitionBy(CARD, "stretch").orderBy(*ARRIVAL_ORDER_COLUMNS)
    return (
        items.repartitionByRange(CARD, *ARRIVAL_ORDER_COLUMNS)
        .sortWithinPartitions(CARD, *ARRIVAL_ORDER_COLUMNS)
        .withColumn("stretch", shiftright(monotonically_increasing_id(), _CHUNK_BITS))
        .withColumn("gain", F.sum("points").over(chunk_window.rowsBetween(*_SO_FAR)))
        .withColumn(
            "best_gain", F.max("gain").over(chunk_window.rowsBetween(*_EARLIER))
        )
    )


def summarize_chunks(running_points: DataFrame) -> DataFrame:
    """Reduce ``compute_running_points`` output to chunk totals and items that set a new chunk peak.

    A total row has a null offset and holds the chunk's overall ``gain`` and ``best_gain``.
    """
    totals = running_points.groupBy(CARD, "stretch").agg(
        F.sum("points").alias("gain"), F.max("gain").alias("best_gain")
    )
    peak_items = running_points.where("best_gain IS NULL OR gain > best_gain").drop(
        "points", "appended_at"
    )
    return peak_items.unionByName(totals, allowMissingColumns=True)


def with_opening_balances(chunk_summaries: DataFrame) -> DataFrame:
    """Replace each total in a stream of ``summarize_chunks`` rows with the chunk's opening state.

    That state is the card's balance (``base``) and its highest balance so far (``earlier_peak``).
    """
    totals = chunk_summaries.where(isnull("msg_offset")).select(
        *CHUNK_KEY, "gain", "best_gain"
    )
    opening_balances = totals.groupBy(CARD).applyInPandasWithState(
        balances.carry_over,
        balances.OPENINGS,
        balances.STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return chunk_summaries.where(isnotnull("msg_offset")).unionByName(
        opening_balances, allowMissingColumns=True
    )


def milestones(rows: DataFrame) -> DataFrame:
    """Find the items in a ``with_opening_balances`` batch that take a card to a new highest level."""
    opening_balances = rows.where(isnull("msg_offset")).select(
        *CHUNK_KEY, "base", "earlier_peak"
    )
    peak_items = rows.where(isnotnull("msg_offset")).drop("base", "earlier_peak")
    balance = col("base") + col("gain")
    previous_peak = greatest("earlier_peak", col("base") + col("best_gain"))
    milestone_items = peak_items.join(opening_balances, CHUNK_KEY).where(
        _reward_level(balance) > _reward_level(previous_peak)
    )
    milestone_cols = _reward_level(balance).alias("level"), balance.alias("balance")
    return milestone_items.select(
        CARD, *milestone_cols, *POSITION_COLUMNS, "InvoiceNumber"
    )


def _reward_level(balance: Column) -> Column:
    return floor_div(greatest(balance, lit(0)), POINTS_PER_LEVEL)


def _balance_aggregates() -> list[Column]:
    return [
        F.sum("TotalValue").alias("TotalPurchase"),
        F.sum(item_points(col("TotalValue"))).alias("AggregatedRewards"),
    ]


def _invoice_points() -> Column:
    points = transform("InvoiceLineItems.TotalValue", item_points)
    return aggregate(points, lit(None).cast(LONG), _null_safe_add)


def _null_safe_add(total: Column, value: Column) -> Column:
    """Add two columns, ignoring nulls as ``sum`` does."""
    return coalesce(total + value, total, value)
