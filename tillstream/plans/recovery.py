"""Restart and failure scenarios that verify job output is complete after recovery."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from tillstream.functions.avro_codec import AvroSchema
from tillstream.jobs.flatten import (
    TOPIC_FLATTEN,
    start_landing_service,
    start_topic_flatten,
)
from tillstream.jobs.intake import start_invoice_tail
from tillstream.jobs.notifications import start_notification_store, start_notifications
from tillstream.jobs.rewards import read_reward_totals, start_rewards
from tillstream.operators.decode import decode_json
from tillstream.operators.loyalty import CARD
from tillstream.operators.skew import salted_join
from tillstream.schemas import BALANCE_SCHEMA
from tillstream.sources.landing import ManagedLandingFolder
from tillstream.sources.replay import (
    FILES_PER_BATCH,
    Replay,
    assign_quantile_buckets,
    is_in_last_week,
)
from tillstream.sources.topics import (
    POSITION_COLUMNS,
    FolderTopic,
    decode_key,
    get_latest_per_key,
)
from tillstream.storage.tables import AppendTable
from tillstream.streaming.drills import failing_after_write, unable_to_save
from tillstream.streaming.runner import Trigger, running
from tillstream.streaming.sinks import FileSink, FormatSink


def flatten_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the invoice topic across a graceful stop and a mid-batch failure.

    The failure occurs after a batch is written but before it is committed to the checkpoint. The
    output folder still contains every item exactly once.
    """
    fields = ["InvoiceNumber", "StoreID", "ItemCode", "ItemQty", "TotalValue"]
    columns = [*POSITION_COLUMNS, "item_no", *fields]
    with Replay(spark, data_dir) as replay:
        sink = FileSink(replay.output("items"), "json")
        num_batches = max(3, replay.batches("invoice_topic"))
        slice_id = assign_quantile_buckets(
            replay.table("invoice_topic"), col("msg_offset"), num_batches
        )
        records_df = replay.stream("invoice_topic", cut=slice_id, least_slices=3)
        slices = replay.slices()
        start_job = partial(start_topic_flatten, records_df, sink, columns=columns)

        # Run 1 stops between micro-batches, with unprocessed records pending.
        next(slices)
        with running(start_job(run=replay.run(Trigger.every("1000 days")))) as (query,):
            while not (query.lastProgress or query.awaitTermination(0.05)):
                pass
            next(slices)
        # Run 2 fails, run 3 retries the failed batch, and run 4 finds no new data.
        with running(start_job(run=replay.run(Trigger.back_to_back()))) as (query,):
            with unable_to_save(query, replay.run().checkpoint / TOPIC_FLATTEN):
                next(slices)
        replay.play(start_job)
        replay.catch_up(start_job)
        return sink.read()


def landing_folder_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain a landing folder across a stop and a failure; return per-file status after each run.

    Run 1 ingests the files from before the last week as they land, run 2 fails before writing any
    output, and run 3 ingests the rest. A file leaves the folder only after its items are committed.
    """
    with Replay(spark, data_dir) as replay:
        landing = ManagedLandingFolder(replay.root)
        items_table = AppendTable(replay.output("items"), "json")
        start_job = partial(
            start_landing_service, landing, files_per_batch=FILES_PER_BATCH
        )
        lines_df = replay.table("invoice_files")
        files_df = replay.stage(
            lines_df.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
        )
        is_last_week = is_in_last_week(files_df, "landed_at")

        def land_files(condition: Column) -> None:
            landing.land(
                salted_join(
                    lines_df, files_df.filter(condition), "file_name", "line_no", "semi"
                )
            )

        def build_report(
            run: int,
            landed_df: DataFrame,
            previous_df: DataFrame | None = None,
            last_commit: int = 0,
        ) -> DataFrame:
            """Report each file's presence in the landing folder and its item row count.

            Commits are immutable, so counts up to ``last_commit`` are reused from ``previous_df``.
            """
            dfs = [
                landed_df.selectExpr(
                    "file_name", "false AS in_folder", "0 AS item_rows"
                ),
                landing.read().selectExpr("file_name", "true", "0"),
                items_table.read_after(last_commit, like=landed_df).selectExpr(
                    "file_name", "false", "1"
                ),
            ]
            if previous_df is not None:
                ingested_df = previous_df.filter("item_rows > 0")
                dfs.append(ingested_df.selectExpr("file_name", "false", "item_rows"))
            by_file = reduce(DataFrame.union, dfs).groupBy(
                lit(run).alias("run"), "file_name"
            )
            agg_exprs = F.max("in_folder").alias("in_folder"), F.sum("item_rows").alias(
                "item_rows"
            )
            return replay.keep(by_file.agg(*agg_exprs))

        with running(start_job(items_table, replay.run())) as (query,):
            land_files(~is_last_week)
            query.processAllAvailable()
        run1_df, last_commit = (
            build_report(1, files_df.filter(~is_last_week)),
            items_table.head().number,
        )
        land_files(is_last_week)
        if not files_df.isEmpty():
            with failing_after_write(FormatSink("noop")) as failing_sink:
                replay.catch_up(start_job, failing_sink)
        run2_df, last_commit = (
            build_report(2, files_df, run1_df, last_commit),
            items_table.head().number,
        )
        replay.catch_up(start_job, items_table)
        return reduce(
            DataFrame.union,
            [run1_df, run2_df, build_report(3, files_df, run2_df, last_commit)],
        )


def rewards_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the rewards job before the last week and resume it; return each run's final totals.

    Simulates a maintenance stop: the second run reads only new records, but its totals include the
    state restored from the first run.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("customer-rewards"))
        schema = AvroSchema.bundled()
        items_df, cutoff_slice = _stream_items_with_cutoff(replay)

        replay.play(start_rewards, items_df, topic, schema, until=cutoff_slice)
        resume_offset = topic.end_offset()
        replay.play(start_rewards, items_df, topic, schema)

        run = when(col("msg_offset") < resume_offset, 1).otherwise(2)
        latest_df = decode_json(
            get_latest_per_key(topic.read().withColumn("run", run), "run"),
            BALANCE_SCHEMA,
        )
        return latest_df.select("run", decode_key().alias(CARD), *BALANCE_SCHEMA.names)


def rewards_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the rewards job from 3 to 8 state partitions before the last week; return its totals.

    Spark fixes the partition count when a checkpoint is created, so scaling up requires migrating
    to a new checkpoint. ``moved_rewards`` holds the points migrated from the old job's state.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("customer-rewards"))
        schema = AvroSchema.bundled()
        items_df, cutoff_slice = _stream_items_with_cutoff(replay)

        replay.move_to("old", parallelism=3)
        replay.play(start_rewards, items_df, topic, schema, until=cutoff_slice)
        old_checkpoint = replay.run().checkpoint
        replay.move_to("new", parallelism=8)
        replay.play(start_rewards, items_df, topic, schema, moved_from=old_checkpoint)

        old_df = read_reward_totals(old_checkpoint).select(
            CARD, col("AggregatedRewards").alias("moved_rewards")
        )
        combined_df = read_reward_totals(replay.run().checkpoint).unionByName(
            old_df, allowMissingColumns=True
        )
        agg_exprs = [
            F.max(name).alias(name) for name in combined_df.columns if name != CARD
        ]
        return replay.keep(combined_df.groupBy(CARD).agg(*agg_exprs))


def notifications_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each notification exactly once, even when the producer fails and resends a batch.

    Topic delivery is at-least-once. Each notification identifies its source record, so the consumer
    can distinguish a duplicate delivery from the notification for a resent invoice.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.scratch / "notifications", idempotent=False)
        notifications_table = AppendTable(replay.output("notifications"))
        invoices_df = replay.stream("invoice_topic")

        next(replay.slices(), None)
        with failing_after_write(topic) as failing_sink:
            replay.catch_up(
                start_notifications, invoices_df, failing_sink, keyed_only=True
            )
        replay.play(start_notifications, invoices_df, topic, keyed_only=True)
        replay.play(
            start_notification_store, replay.subscribe(topic), notifications_table
        )
        return notifications_table.read()


def topic_read_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe at the latest offset before the last week, then restart once as records arrive.

    A new consumer skips existing records only on its first start: records appended while it is
    stopped are still read. Returns the consumed records.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.scratch / "invoices")
        sink = FileSink(replay.output("seen"))
        records_df = replay.table("invoice_topic")
        is_new = is_in_last_week(records_df, "appended_at")
        new_df = records_df.filter(is_new)
        bucket = assign_quantile_buckets(new_df, unix_micros("appended_at"), 2)

        topic.restore(records_df.filter(~is_new))
        with running(start_invoice_tail(topic, sink, replay.run())) as (consumer,):
            topic.restore(new_df.filter(bucket == 0))
            consumer.processAllAvailable()
        topic.restore(new_df.filter(bucket == 1))
        replay.catch_up(start_invoice_tail, topic, sink)
        return sink.read()


def _stream_items_with_cutoff(replay: Replay) -> tuple[DataFrame, int]:
    """Return the item topic as a stream and the index of the first slice of its last week."""
    items_df = replay.table("item_topic")
    num_batches = replay.batches("item_topic")
    is_last_week = is_in_last_week(items_df, "appended_at").cast("int")
    slice_id = is_last_week * num_batches + assign_quantile_buckets(
        items_df, unix_micros("appended_at"), num_batches
    )
    return replay.stream("item_topic", cut=slice_id), num_batches
