"""Jobs that maintain a bounded-size aggregate per key: a sketch or a user-defined fold."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.pairwise import Combine
from tillstream.operators import sketches
from tillstream.operators.functional import fold_by_key
from tillstream.operators.items import STORE_DAY_KEY
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import KeyedTable, SnapshotTable
from tillstream.streaming.runner import Run
from tillstream.streaming.sinks import BatchId, MultiTableSink, cached


def store_day_table(path: SharedPath) -> KeyedTable:
    return KeyedTable(path, STORE_DAY_KEY)


def store_table(path: SharedPath) -> KeyedTable:
    return KeyedTable(path, ["store_id"])


def start_card_counts(
    invoices: DataFrame, counts: KeyedTable, run: Run
) -> StreamingQuery:
    """Maintain an approximate distinct count of cards per store and day."""
    return run.start(
        "card-counts", sketches.estimate_distinct_cards(invoices), counts, "update"
    )


def start_basket_quantiles(
    invoices: DataFrame, quantiles: KeyedTable, run: Run
) -> StreamingQuery:
    """Maintain the median and upper quantiles of invoice totals per store."""
    return run.start(
        "basket-quantiles", sketches.basket_quantiles(invoices), quantiles, "update"
    )


def rebuild_daily_reach(invoices: DataFrame, daily: SnapshotTable) -> None:
    """Write a daily sketch of each item's distinct buyers, mergeable over any date range."""
    daily.write(sketches.build_daily_reach_sketches(invoices))


def start_fold(
    rows: DataFrame, combine: Combine, results: KeyedTable, run: Run
) -> StreamingQuery:
    """Apply ``fold_by_key`` incrementally to a stream, grouping by the keys of ``results``."""

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(fold_by_key(batch_df, results.keys, combine)) as batch_aggregates:
            stored_aggregates = results.lookup(
                batch_aggregates.select(results.keys), like=batch_aggregates
            )
            results.write(
                fold_by_key(
                    batch_aggregates.unionByName(stored_aggregates),
                    results.keys,
                    combine,
                ),
                batch_id,
            )

    return run.start("fold", rows, MultiTableSink(merge_batch, last=results))


def start_whole_fold(
    rows: DataFrame, combine: Combine, result: SnapshotTable, run: Run
) -> StreamingQuery:
    """Fold an entire stream into one row, written after each batch. No other state is kept."""

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        stored_aggregate = result.read(like=batch_df)
        result.write(
            fold_by_key(batch_df.unionByName(stored_aggregate), [], combine), batch_id
        )

    return run.start("whole-fold", rows, MultiTableSink(merge_batch, last=result))
