"""Jobs that detect anomalies in the invoice stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.json_codec import to_json_object
from tillstream.operators import alerts
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import KeyedTable, SnapshotTable, Table
from tillstream.streaming.runner import Run
from tillstream.streaming.sinks import (
    BatchSink,
    FanoutSink,
    Sink,
    make_cached_transform_sink,
)
from tillstream.streaming.watermarks import buffer_until_hour_complete


def start_card_reuse_alerts(
    invoices: DataFrame, output: BatchSink, run: Run
) -> StreamingQuery:
    """Alert when a card is used shortly after being used in another store."""
    buffered_df = buffer_until_hour_complete(
        alerts.filter_card_uses(invoices),
        before=alerts.CARD_REUSE_WINDOW,
        after=timedelta(),
    )
    return run.start(
        "card-reuse", buffered_df, make_cached_transform_sink(alerts.card_reuse, output)
    )


def silence_table(path: SharedPath) -> KeyedTable:
    """Return a table with one row per inactivity gap; a resume event overwrites its alert."""
    return KeyedTable(path, [*alerts.TILL_KEY, "silent_since"])


def start_till_watch(invoices: DataFrame, silences: Sink, run: Run) -> StreamingQuery:
    """Emit an alert when a till becomes inactive, and another when it resumes."""
    return run.start("till-watch", alerts.detect_till_silences(invoices), silences)


def learn_usual_amounts(history: DataFrame, usual: SnapshotTable) -> None:
    """Save each store's baseline invoice amount for use by ``start_amount_scoring``."""
    usual.write(alerts.usual_amounts(history))


def start_amount_scoring(
    invoices: DataFrame, usual: Table, scores: BatchSink, topic: BatchSink, run: Run
) -> StreamingQuery:
    """Score amounts against the saved baselines and publish outliers keyed by store."""

    def build_outlier_records(scored_df: DataFrame) -> DataFrame:
        value = to_json_object("arrival_id", "total_amount", "score").alias("value")
        return scored_df.filter("unusual").select(col("store_id").alias("key"), value)

    sink = FanoutSink(
        (lambda scored_df: scored_df, scores), (build_outlier_records, topic)
    )
    return run.start(
        "amount-scoring", alerts.score_amounts(invoices, usual.read()), sink
    )
