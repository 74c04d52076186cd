"""Store sales aggregated by time window, shopping session, day and product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.clock import DAY, HOUR, slot
from tillstream.jobs import sales as jobs
from tillstream.sources.replay import Replay
from tillstream.storage.tables import AppendTable, SnapshotTable
from tillstream.streaming.sinks import FileSink

_SALE_COLUMNS = ["arrived_at", "created_time", "store_id", "total_amount"]


def store_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stores by invoice count.

    The table is overwritten atomically after each micro-batch, so a dashboard never shows a mix of
    two rankings. Stores with equal counts share a rank.
    """
    with Replay(spark, data_dir) as replay:
        leaderboard_table = SnapshotTable(replay.output("leaderboard"))
        replay.play(
            jobs.start_leaderboard,
            replay.stream("invoices", *_SALE_COLUMNS),
            leaderboard_table,
        )
        return leaderboard_table.read()


def store_sales_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time sales per store in 15-minute tumbling windows.

    Windows use event time rather than arrival time, so network delays don't shift sales between
    windows. Each window is emitted once and then evicted from state.
    """
    with Replay(spark, data_dir) as replay:
        sink = FileSink(replay.output("windows"))
        invoices_df = replay.stream("invoices", *_SALE_COLUMNS, closing=True)
        replay.play(
            jobs.start_store_windows, invoices_df, sink, length=jobs.QUARTER_HOUR
        )
        return sink.read().drop("mean_amount")


def store_sales_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time sales per store in one-hour windows that slide every 15 minutes.

    This gives a smoother series than tumbling windows. Each invoice falls into four windows.
    """
    with Replay(spark, data_dir) as replay:
        sink = FileSink(replay.output("windows"))
        invoices_df = replay.stream("invoices", *_SALE_COLUMNS, closing=True)
        replay.play(
            jobs.start_store_windows, invoices_df, sink, length=HOUR, slide=HOUR / 4
        )
        return sink.read()


def card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's purchases into session windows with a 30-minute inactivity gap.

    Multiple receipts from one visit form a single session. Only on-time invoices are included, and
    an out-of-order invoice can merge two sessions.
    """
    with Replay(spark, data_dir) as replay:
        sink = FileSink(replay.output("trips"))
        invoices_df = replay.stream(
            "invoices", *_SALE_COLUMNS, "customer_card_no", closing=True
        )
        replay.play(jobs.start_card_sessions, invoices_df, sink)
        return sink.read()


def closed_windows_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized hourly store totals and the day each closed, using one micro-batch per day.

    Intended for consumers that cannot handle updates. A window closes once the maximum event time
    is two hours past its end; later invoices for it are dropped, and open windows are not emitted.
    """
    with Replay(spark, data_dir) as replay:
        hourly_table = AppendTable(replay.output("hours"))
        invoices_df = replay.stream(
            "invoices", *_SALE_COLUMNS, cut=slot("arrived_at", DAY)
        )
        replay.play(jobs.start_closed_hours, invoices_df, hourly_table)
        return hourly_table.read()


def late_invoice_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly totals, then backfill them with late-arriving invoices.

    The streaming totals have low latency; the backfilled totals are complete. Invoices with a
    missing or future event time are quarantined, and the merge is idempotent.
    """
    with Replay(spark, data_dir) as replay:
        totals_table = jobs.live_totals_table(replay.output("hours"))
        late_table, quarantine_table = (
            AppendTable(replay.output(name)) for name in ("late", "implausible")
        )
        invoices_df = replay.stream("invoices", "arrival_id", *_SALE_COLUMNS)
        replay.play(
            jobs.start_live_totals,
            invoices_df,
            totals_table,
            late_table,
            quarantine_table,
        )
        jobs.merge_late_invoices(late_table, totals_table)
        return jobs.merged_totals(totals_table)


def sales_hour_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up finalized hourly windows into daily store totals, including each day's peak hour.

    Daily totals are derived from the hourly table, so the two are always consistent. Only on-time
    invoices are included.
    """
    with Replay(spark, data_dir) as replay:
        hourly_table = AppendTable(replay.output("hours"))
        daily_table = jobs.daily_table(replay.output("days"))
        invoices_df = replay.stream("invoices", *_SALE_COLUMNS, closing=True)
        replay.play(jobs.start_daily_rollup, invoices_df, hourly_table, daily_table)
        daily_df = daily_table.read().withColumn(
            "active_hours", col("active_hours").cast("int")
        )
        return daily_df.select("*", "peak.*").drop("peak")


def top_items_per_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling items per store and day.

    Used for restocking, so items are ranked by units sold net of refunds. A late invoice updates
    the ranking for its sale date, no matter how old.
    """
    with Replay(spark, data_dir) as replay:
        best_sellers_table = jobs.best_seller_table(replay.output("best-sellers"))
        replay.play(
            jobs.start_best_sellers, replay.stream("invoices"), best_sellers_table
        )
        return best_sellers_table.read()


def category_sales_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of daily sales by state and category from both JSON invoice feeds.

    Many invoices appear in both feeds, so they are deduplicated by invoice number, keeping the
    latest topic record or, if there is none, the latest file record. A rerun overwrites the table.
    """
    with Replay(spark, data_dir) as replay:
        table = jobs.category_table(replay.output("category-sales"))
        feed_dfs = [replay.table(name) for name in ("invoice_files", "invoice_topic")]
        stores_df = replay.table("stores")
        products_df = replay.table("products")
        jobs.rebuild_category_sales(*feed_dfs, stores_df, products_df, table)
        return table.read()
