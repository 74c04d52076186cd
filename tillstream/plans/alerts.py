"""Alerts raised from the invoice stream."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import alerts as jobs
from tillstream.operators.alerts import filter_confirmed_silences
from tillstream.sources.replay import Replay, is_in_last_week
from tillstream.sources.topics import FolderTopic
from tillstream.storage.tables import AppendTable, SnapshotTable

_ALERT_BASE_COLUMNS = ["arrival_id", "arrived_at", "created_time", "store_id"]


def card_reuse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invoices whose card was used in another store within the previous ten minutes.

    Such reuse suggests a shared or cloned card. Only on-time invoices are considered. Each alert
    includes the number of matching earlier uses and the time of the most recent one.
    """
    with Replay(spark, data_dir) as replay:
        alerts = AppendTable(replay.output("alerts"))
        invoices = replay.stream(
            "invoices", *_ALERT_BASE_COLUMNS, "customer_card_no", closing=True
        )
        replay.play(jobs.start_card_reuse_alerts, invoices, alerts)
        return alerts.read()


def silent_tills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect till inactivity of over two hours, along with when activity resumed, if it did.

    An inactive till may be faulty or offline, so a timer raises the alert without waiting for the
    next sale. Only on-time invoices are considered, and overnight gaps also count as inactivity.
    """
    with Replay(spark, data_dir) as replay:
        inactivity_table = jobs.silence_table(replay.output("silences"))
        invoices = replay.stream(
            "invoices", *_ALERT_BASE_COLUMNS, "pos_id", closing=True
        )
        replay.play(jobs.start_till_watch, invoices, inactivity_table)
        return filter_confirmed_silences(inactivity_table.read())


def unusual_invoice_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's invoices against per-store baselines fitted on earlier data.

    The score is the z-score of the log amount. Outliers beyond three standard deviations, often
    data entry errors, are also published to a topic. Refunds are not scored.
    """
    with Replay(spark, data_dir) as replay:
        is_recent = is_in_last_week(replay.table("invoices"), "arrived_at")
        baselines = SnapshotTable(replay.output("usual-amounts"))
        jobs.learn_usual_amounts(replay.table("invoices").filter(~is_recent), baselines)

        scores = AppendTable(replay.output("scores"))
        topic = FolderTopic(replay.output("unusual-invoices"))
        invoices = replay.stream("invoices").filter(is_recent)
        replay.play(jobs.start_amount_scoring, invoices, baselines, scores, topic)
        return scores.read()
