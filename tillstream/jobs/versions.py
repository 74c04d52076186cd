"""Streaming jobs that deduplicate resent invoices and apply invoice corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import HOUR
from tillstream.operators import corrections, dedup
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import MERGE_SUM, KeyedTable, SnapshotTable
from tillstream.streaming.runner import Run
from tillstream.streaming.sinks import (
    BatchId,
    BatchSink,
    MultiTableSink,
    FanoutSink,
    cached,
    make_cached_transform_sink,
)


def start_dedup(invoices: DataFrame, kept: BatchSink, run: Run) -> StreamingQuery:
    """Append the first delivery of each invoice, keeping its number in state indefinitely."""
    annotated = dedup.with_first_arrivals(invoices)
    return run.start(
        "dedup",
        annotated,
        make_cached_transform_sink(dedup.first_deliveries, kept),
        "update",
    )


def start_horizon_dedup(
    invoices: DataFrame, kept: BatchSink, run: Run, horizon: timedelta = HOUR
) -> StreamingQuery:
    """Append invoices, dropping resends that arrive within ``horizon`` of the previous delivery."""
    query_name = "horizon-dedup"
    history_table = SnapshotTable(run.home(query_name) / "recent")

    def deduplicate_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            batch_history = dedup.select_dedup_history(batch_df)
            stored_history = history_table.read(like=batch_history)
            kept.write(
                dedup.drop_resends_within_horizon(batch_df, horizon, stored_history),
                batch_id,
            )
            history_table.write(
                dedup.prune_dedup_history(
                    batch_history.unionByName(stored_history), horizon
                ),
                batch_id,
            )

    return run.start(
        query_name, invoices, MultiTableSink(deduplicate_batch, last=history_table)
    )


def version_table(path: SharedPath) -> KeyedTable:
    """Return a table of the full ``current`` invoice and ``deliveries`` count per invoice number."""
    merge_rules = {"current": dedup.LATEST_VERSION_EXPR, "deliveries": MERGE_SUM}
    return KeyedTable(path, ["invoice_number"], merge_rules)


def start_invoice_upsert(
    invoices: DataFrame, versions: KeyedTable, unnumbered: BatchSink, run: Run
) -> StreamingQuery:
    """Upsert the latest version of each invoice, routing null invoice numbers to ``unnumbered``."""
    sink = FanoutSink(
        (lambda df: df.filter(isnull("invoice_number")), unnumbered),
        (dedup.current_versions, versions),
    )
    return run.start("invoice-upsert", invoices, sink)


def booked_sales_table(path: SharedPath) -> KeyedTable:
    """Return a table of daily store totals. ``corrections.daily_sales`` omits emptied groups."""
    return KeyedTable(path, corrections.GROUP)


def start_corrected_sales(
    invoices: DataFrame, booked: KeyedTable, run: Run
) -> StreamingQuery:
    """Maintain daily store totals in which a correction replaces its invoice's prior contribution."""
    query_name = "corrected-sales"
    group_keys = corrections.GROUP
    entry_table = KeyedTable(
        run.home(query_name) / "entries",
        [*group_keys, "invoice_number"],
        by_day="sale_date",
    )

    def update_totals(changed_entries: DataFrame, batch_id: BatchId) -> None:
        with cached(changed_entries):
            entry_table.write(changed_entries, batch_id)
            affected_entries = entry_table.lookup(
                changed_entries.select(group_keys).distinct()
            )
            booked.write(corrections.aggregate_group_totals(affected_entries), batch_id)

    return run.start(
        query_name,
        corrections.entries(invoices),
        MultiTableSink(update_totals, last=booked),
        "update",
    )
