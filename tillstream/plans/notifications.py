"""Plans that publish loyalty notifications from the invoice topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.functions.clock import floor_div
from tillstream.jobs import notifications as jobs
from tillstream.jobs.capacity import load_test
from tillstream.operators.decode import decode_json
from tillstream.operators.loyalty import SHORT_NOTIFICATION_FIELDS
from tillstream.operators.ranking import with_row_number
from tillstream.schemas import NOTIFICATION_SCHEMA
from tillstream.sources.arrivals import BlockProducer, RateController
from tillstream.sources.feeds import read_feed
from tillstream.sources.replay import Replay
from tillstream.sources.topics import (
    ARRIVAL_ORDER_COLUMNS,
    POSITION_COLUMNS,
    FolderTopic,
    decode_key,
    origin,
    decode_value,
)
from tillstream.storage.workspace import Workspace
from tillstream.streaming.runner import running
from tillstream.streaming.sinks import FileSink

_APPENDED_PER_CORE = 200
_MAX_DELAY_SECONDS = 1.0


def loyalty_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one notification per invoice record and return the raw and decoded messages.

    Each notification reports the loyalty points earned, which are 20% of the invoice total.
    Malformed records also produce a notification, with a null key and an empty JSON object.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("notifications"))
        replay.play(jobs.start_notifications, replay.stream("invoice_topic"), topic)
        published_df = decode_json(topic.read(), NOTIFICATION_SCHEMA)
        return published_df.select(
            decode_key(), decode_value(), *SHORT_NOTIFICATION_FIELDS
        )


def notify_and_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run notifications and flattening concurrently and return both outputs, tagged by ``sink``.

    Both queries read the invoice topic in one application, but each has its own checkpoint, so
    they can lag or restart independently.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("notifications"))
        items_sink = FileSink(replay.output("items"), "json")
        replay.play(
            jobs.start_notify_and_flatten,
            replay.stream("invoice_topic"),
            topic,
            items_sink,
        )
        notifications_df = decode_json(topic.read(), NOTIFICATION_SCHEMA).select(
            lit("notifications").alias("sink"), decode_key(), *NOTIFICATION_SCHEMA.names
        )
        items_df = items_sink.read().withColumn("sink", lit("items"))
        return notifications_df.unionByName(items_df, allowMissingColumns=True)


def continuous_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append invoices to a topic incrementally while the low-latency job consumes it.

    Customers should be notified of their points while still at the till. Returns each notification
    with the partition and offset of its source invoice. ``delay_seconds`` is the latency from the
    invoice appearing in the topic until the job has published the notification and checkpointed.
    Appends start at one small block of invoices and grow while latency stays well under a second.
    """
    with Replay(spark, data_dir) as replay:
        topic = FolderTopic(replay.output("notifications"))
        block_size = _APPENDED_PER_CORE * spark.sparkContext.defaultParallelism
        records_df = with_row_number(
            replay.table("invoice_topic"), ARRIVAL_ORDER_COLUMNS, replay
        )
        records_df = records_df.withColumn(
            "block", floor_div(col("row_no"), block_size)
        )
        producer = BlockProducer(records_df, replay)
        source = producer.topic
        sink = producer.expiring(topic)
        with running(jobs.start_instant_notifications(source, sink, replay.run())) as (
            query,
        ):
            # Warm up with an empty append so the job compiles its code first.
            source.restore(records_df.limit(0))
            query.processAllAvailable()
            block_delays = list(
                producer.feed(query, RateController(_MAX_DELAY_SECONDS))
            )
        delays_df = spark.createDataFrame(
            block_delays, "block long, delay_seconds double"
        )
        record_delays_df = records_df.join(delays_df, "block")
        published_df = decode_json(topic.read(), NOTIFICATION_SCHEMA).select(
            *origin(), decode_key(), decode_value(), *SHORT_NOTIFICATION_FIELDS
        )
        return published_df.join(
            replay.keep(record_delays_df.select(*POSITION_COLUMNS, "delay_seconds")),
            POSITION_COLUMNS,
        )


def rate_load_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load test notifications and flattening at fixed input rates and return each trial's results.

    Use this to size a cluster before production: its maximum throughput lies between the highest
    ``sustained`` rate and the lowest unsustained one. The ``load-test`` command runs longer trials.
    """
    with Workspace(spark) as workspace:
        records_df = read_feed(spark, data_dir, "invoice_topic")
        return load_test(records_df, workspace, seconds=4, max_delay=4.5)
