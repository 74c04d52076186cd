"""Approximate distinct card counts and quantiles, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import summaries
from tillstream.operators import sketches
from tillstream.sources.feeds import read_feed
from tillstream.sources.replay import Replay
from tillstream.storage.tables import SnapshotTable


def distinct_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per store and day, updated incrementally from the stream.

    Used as a measure of footfall. The count is approximate, typically within 2%, so memory usage
    stays bounded regardless of a store's traffic.
    """
    with Replay(spark, data_dir) as replay:
        counts_table = summaries.store_day_table(replay.output("card-counts"))
        replay.play(
            summaries.start_card_counts, replay.stream("invoices"), counts_table
        )
        return counts_table.read()


def item_reach_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per item over a rolling seven days, from stored daily sketches.

    Daily distinct counts are not additive because of repeat buyers, but sketches can be merged.
    Card counts are approximate; ``item_rows`` is exact.
    """
    with Replay(spark, data_dir) as replay:
        daily_reach_table = SnapshotTable(replay.output("daily-reach"))
        summaries.rebuild_daily_reach(replay.table("invoices"), daily_reach_table)
        return sketches.rolling_item_reach(daily_reach_table.read())


def basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each store's invoice totals from the stream.

    Unlike the mean, quantiles are robust to outliers. Each estimate is an observed total, with a
    rank error of at most 0.05%.
    """
    with Replay(spark, data_dir) as replay:
        quantiles_table = summaries.store_table(replay.output("quantiles"))
        replay.play(
            summaries.start_basket_quantiles, replay.stream("invoices"), quantiles_table
        )
        return quantiles_table.read()


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invoice arrival lag per day, as a basis for choosing the watermark delay.

    Lags are in milliseconds. Quantiles are approximate; the ``late`` count (lag over two hours) and
    the ``ahead`` count (event time after arrival time) are exact.
    """
    return sketches.summarize_arrival_lags(read_feed(spark, data_dir, "invoices"))
