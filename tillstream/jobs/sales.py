"""Jobs that maintain store sales tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import DAY, HOUR, slot
from tillstream.operators import items, routes, windows
from tillstream.operators.ranking import rank_by_count
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import (
    MERGE_MAX,
    MERGE_SUM,
    KeyedTable,
    SnapshotTable,
    Table,
)
from tillstream.streaming.runner import Run
from tillstream.streaming.sinks import (
    BatchId,
    BatchSink,
    MultiTableSink,
    FanoutSink,
    Sink,
    cached,
)
from tillstream.streaming.watermarks import EAGER_WATERMARK_CONF

QUARTER_HOUR = timedelta(minutes=15)

_STORE_HOUR_KEYS = ["hour_start", "store_id"]


def start_leaderboard(
    invoices: DataFrame, board: SnapshotTable, run: Run
) -> StreamingQuery:
    """Overwrite the ranking of all stores after every batch."""
    totals = invoices.groupBy("store_id").agg(*windows.sales_aggregates())

    def write_ranking(stores: DataFrame, batch_id: BatchId) -> None:
        with cached(stores):
            board.write(rank_by_count(stores, "invoice_count"), batch_id)

    return run.start(
        "leaderboard", totals, MultiTableSink(write_ranking, last=board), "complete"
    )


def start_store_windows(
    invoices: DataFrame,
    totals: Sink,
    run: Run,
    length: timedelta = QUARTER_HOUR,
    slide: timedelta | None = None,
) -> StreamingQuery:
    """Append each store's on-time sales per window, once the window is finalized."""
    return run.start(
        "store-windows", windows.aggregate_store_sales(invoices, length, slide), totals
    )


def start_card_sessions(invoices: DataFrame, trips: Sink, run: Run) -> StreamingQuery:
    """Append each card's shopping sessions once they have closed."""
    return run.start("card-sessions", windows.card_sessions(invoices), trips)


def start_closed_hours(invoices: DataFrame, hours: Table, run: Run) -> StreamingQuery:
    """Append each finalized hourly store total, with the date of the batch that closed it.

    Spark emits a window one batch after it closes, so each batch records its date in the table's
    commit metadata for the next batch to read.
    """

    def append_closed_hours(batch_df: DataFrame, batch_id: BatchId) -> None:
        previous_batch_day = hours.head().note.get("day")
        closed_on = date_from_unix_date(lit(previous_batch_day).cast("int")).alias(
            "closed_on"
        )
        with cached(batch_df):
            (batch_day,) = batch_df.agg(
                coalesce(F.max("arrival_day"), lit(previous_batch_day))
            ).first()
            closed_hours = batch_df.filter(isnotnull("hour_start"))
            closed_hours = closed_hours.select(
                *_STORE_HOUR_KEYS, closed_on, "invoice_count", "revenue"
            )
            hours.write(closed_hours, batch_id, note={"day": batch_day})

    arrival_days = invoices.select(slot("arrived_at", DAY).alias("arrival_day"))
    combined = windows.closed_hours(invoices).unionByName(
        arrival_days, allowMissingColumns=True
    )
    return run.start(
        "closed-hours",
        combined,
        MultiTableSink(append_closed_hours, last=hours),
        required=EAGER_WATERMARK_CONF,
    )


def daily_table(path: SharedPath) -> KeyedTable:
    sum_rules = dict.fromkeys(["invoice_count", "revenue", "active_hours"], MERGE_SUM)
    return KeyedTable(
        path, items.STORE_DAY_KEY, sum_rules | {"peak": windows.PEAK_HOUR_EXPR}
    )


def start_daily_rollup(
    invoices: DataFrame, hourly: BatchSink, daily: KeyedTable, run: Run
) -> StreamingQuery:
    """Append each finalized hour to ``hourly`` and roll it up into ``daily``."""
    sink = FanoutSink((lambda hours: hours, hourly), (windows.roll_up_days, daily))
    return run.start(
        "daily-rollup", windows.aggregate_store_sales(invoices, HOUR), sink
    )


def live_totals_table(path: SharedPath) -> KeyedTable:
    """Return an hourly totals table that sums on-time metrics and keeps the max of ``late``."""
    return KeyedTable(
        path,
        _STORE_HOUR_KEYS,
        {"invoice_count": MERGE_SUM, "revenue": MERGE_SUM, "late": MERGE_MAX},
    )


def start_live_totals(
    invoices: DataFrame,
    totals: KeyedTable,
    late: BatchSink,
    implausible: BatchSink,
    run: Run,
) -> StreamingQuery:
    """Add on-time invoices to the hourly totals, and route all others to side outputs."""

    def make_filter(punctuality: str):
        return lambda df: df.filter(col("punctuality") == punctuality).drop(
            "punctuality"
        )

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        null_late_totals = lit(None).cast(
            "struct<invoice_count bigint, revenue double>"
        )
        return windows.aggregate_hourly_sales(
            make_filter("timely")(batch_df)
        ).withColumn("late", null_late_totals)

    sink = FanoutSink(
        (make_filter("late"), late),
        (make_filter("implausible"), implausible),
        (compute_deltas, totals),
    )
    return run.start("live-totals", windows.with_punctuality(invoices), sink)


def merge_late_invoices(late: Table, totals: KeyedTable) -> None:
    """Merge late invoices into the totals. Idempotent, and safe while the stream is running."""
    totals.write(
        windows.aggregate_hourly_sales(late.read()).select(
            *_STORE_HOUR_KEYS,
            lit(0).cast("long").alias("invoice_count"),
            lit(None).cast("double").alias("revenue"),
            struct("invoice_count", "revenue").alias("late"),
        )
    )


def merged_totals(totals: KeyedTable) -> DataFrame:
    """Return the hourly totals, including the late invoices merged so far."""
    on_time_revenue = col("revenue")
    late_revenue = col("late.revenue")
    return totals.read().select(
        *_STORE_HOUR_KEYS,
        col("invoice_count").alias("timely_invoices"),
        zeroifnull("late.invoice_count").alias("late_invoices"),
        coalesce(on_time_revenue + late_revenue, on_time_revenue, late_revenue).alias(
            "revenue"
        ),
    )


def best_seller_table(path: SharedPath) -> KeyedTable:
    """Return the best-seller table. Daily lists never shrink, so upserts leave no stale ranks."""
    return KeyedTable(path, [*items.STORE_DAY_KEY, "place"])


def start_best_sellers(
    invoices: DataFrame, lists: KeyedTable, run: Run
) -> StreamingQuery:
    """Recompute the top five items for each store and day in a batch, however old the day."""
    query_name = "best-sellers"
    keys = [*items.STORE_DAY_KEY, "item_code"]
    quantity_table = KeyedTable(
        run.home(query_name) / "quantities", keys, MERGE_SUM, by_day="sale_date"
    )

    def update_rankings(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(items.aggregate_daily_quantities(batch_df)) as batch_quantities:
            quantity_table.write(batch_quantities, batch_id)
            affected_quantities = quantity_table.lookup(
                batch_quantities.select(*items.STORE_DAY_KEY).distinct()
            )
            lists.write(items.best_sellers(affected_quantities), batch_id)

    return run.start(
        query_name,
        items.select_item_quantities(invoices),
        MultiTableSink(update_rankings, last=lists),
    )


def category_table(path: SharedPath) -> SnapshotTable:
    return SnapshotTable(path, partition_by=["sale_date"])


def rebuild_category_sales(
    file_lines: DataFrame,
    records: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    table: SnapshotTable,
) -> None:
    """Overwrite daily sales by state and category from stored invoice files and topic records."""
    table.write(routes.category_sales(file_lines, records, stores, products))
