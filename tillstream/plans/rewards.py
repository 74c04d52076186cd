"""Reward totals per loyalty card."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, when
from pyspark.sql.types import StructType

from tillstream.functions.avro_codec import AvroSchema
from tillstream.functions.clock import DAY, shift_timestamp, slot, utc_date
from tillstream.jobs import rewards as jobs
from tillstream.operators.decode import decode_json
from tillstream.operators.loyalty import BALANCE_TTL, CARD, compute_points_shortfall
from tillstream.schemas import BALANCE_SCHEMA
from tillstream.sources.feeds import read_feed
from tillstream.sources.replay import Replay
from tillstream.sources.topics import (
    FolderTopic,
    get_header,
    decode_key,
    get_latest_per_key,
    decode_value,
)
from tillstream.storage.tables import AppendTable
from tillstream.streaming.sinks import FileSink


def rewards_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate members' Avro items by card; return the latest published record for each card.

    A PRIME item earns 20% of its value, truncated to whole points per item. Updated cards are
    published after each micro-batch, so consumers always have the current balance.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("customer-rewards"))
        replay.play(
            jobs.start_rewards, replay.stream("item_topic"), topic, AvroSchema.bundled()
        )
        latest_df = decode_json(get_latest_per_key(topic.read()), BALANCE_SCHEMA)
        return latest_df.select(decode_key(), decode_value(), *BALANCE_SCHEMA.names)


def invoices_to_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JSON invoices to an Avro item topic, then publish reward totals per card.

    This is the end-to-end loyalty pipeline. Its two queries are decoupled by the item topic, so
    each can be stopped, upgraded or scaled independently.
    """
    with Replay(spark, data_dir) as replay:
        items_topic = FolderTopic(replay.scratch / "invoice-items")
        rewards_topic = FolderTopic(replay.output("customer-rewards"))
        invoices_df = replay.stream("invoice_topic")
        replay.play(
            jobs.start_reward_chain,
            invoices_df,
            items_topic,
            rewards_topic,
            AvroSchema.bundled(),
        )
        return _decode_card_records(
            get_latest_per_key(rewards_topic.read()), BALANCE_SCHEMA
        )


def rewards_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rewards job with one micro-batch per day and return every published record.

    This is the changelog that consumers see: one record per card for each day with a purchase,
    holding the card's running totals.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("customer-rewards"))
        items_df = replay.stream("item_topic", cut=slot("appended_at", DAY))
        replay.play(jobs.start_rewards, items_df, topic, AvroSchema.bundled())
        batch_day = utc_date(timestamp_micros(get_header("as_of").cast("long")))
        return _decode_card_records(
            topic.read(), BALANCE_SCHEMA, batch_day.alias("batch_day")
        )


def rewards_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published totals per card after deduplicating resent invoices.

    Only the first record for each invoice number is kept. Deduplication is by invoice rather than
    by item, so two identical items on one invoice both earn points.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("customer-rewards"))
        records_df = replay.stream("invoice_topic", ordered=True)
        replay.play(jobs.start_deduplicated_rewards, records_df, topic)
        return _decode_card_records(
            get_latest_per_key(topic.read()), jobs.COUNTED_BALANCE
        )


def rewards_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the balance topic into a table; return the balances of cards that remain open.

    The table supports balance lookups without scanning the log. Each record replaces the card's
    balance, a tombstone (null value) closes the card, and invalid records go to a rejects table.
    """
    with Replay(spark, data_dir) as replay:
        balances_table = jobs.balance_table(replay.output("balances"))
        rejects_table = AppendTable(replay.output("rejects"))
        records_df = replay.stream("reward_topic", ordered=True)
        replay.play(
            jobs.start_balance_upsert, records_df, balances_table, rejects_table
        )
        return jobs.open_balances(balances_table)


def rewards_merge_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous period's balances and merge the current period's items into them.

    This avoids reprocessing old purchases at the start of a period. ``origin`` indicates whether a
    card was only carried over, is new, or was updated.
    """
    with Replay(spark, data_dir) as replay:
        balances_table = jobs.period_table(replay.output("balances"))
        jobs.load_opening_balances(replay.table("reward_topic"), balances_table)
        items_df = replay.stream("item_topic")
        replay.play(
            jobs.start_balance_merge, items_df, balances_table, AvroSchema.bundled()
        )
        origin = when(~col("active"), "carried").when(~col("carried"), "new")
        labelled_df = balances_table.read().withColumn(
            "origin", origin.otherwise("updated")
        )
        return labelled_df.drop("carried", "active")


def rewards_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all expired and active balances; a balance expires after a week without purchases.

    Expired balances are emitted and evicted from state, so idle cards use no memory. A card that
    is used again restarts from zero.
    """
    with Replay(spark, data_dir) as replay:
        expired_sink = FileSink(replay.output("lapsed"))
        items_df = replay.stream("item_topic", ordered=True)
        replay.play(jobs.start_expiry, items_df, expired_sink, AvroSchema.bundled())
        balances_df = expired_sink.read().unionByName(
            replay.keep(jobs.read_active_balances(replay.run()))
        )
        # The watermark has millisecond precision, so a balance may stay in state just past its TTL.
        max_appended_at = replay.table("item_topic").agg(F.max("appended_at")).scalar()
        return balances_df.withColumn(
            "lapsed", max_appended_at > shift_timestamp("last_at", BALANCE_TTL)
        )


def reward_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications published when a card reaches a new 1,000-point milestone.

    Cardholders are notified once per level: earning back points lost to a refund does not trigger
    another notification. Each notification identifies the item that triggered it.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("milestones"))
        items_df = replay.stream("item_topic", ordered=True)
        replay.play(jobs.start_milestones, items_df, topic, AvroSchema.bundled())
        return _decode_card_records(topic.read(), jobs.MILESTONE)


def announced_points_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the points announced in notifications with the points credited to each card.

    Notifications overstate the balance because only members are credited and points are truncated
    per item. This report quantifies the difference for the service desk.
    """
    return compute_points_shortfall(read_feed(spark, data_dir, "invoice_topic"))


def _decode_card_records(
    records_df: DataFrame, value_schema: StructType, *leading: Column
) -> DataFrame:
    """Decode topic records into the ``leading`` columns, the card number and the value fields."""
    keyed_df = records_df.select(*leading, decode_key().alias(CARD), "msg_value")
    return decode_json(keyed_df, value_schema).drop("msg_value", "broken")
