"""Plans that handle redelivered invoices by deduplicating them or upserting corrections."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import versions as jobs
from tillstream.operators.corrections import BOOKED_COLUMNS, daily_sales
from tillstream.sources.replay import Replay
from tillstream.storage.tables import AppendTable


def dedup_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by invoice number, keeping the first delivery and all rows with a null number.

    Intended for append-only consumers: later duplicates are dropped even if they are
    corrections. Deduplication state never expires.
    """
    with Replay(spark, data_dir) as replay:
        deduped_table = AppendTable(replay.output("invoices"))
        columns = [
            "arrival_id",
            "invoice_number",
            "created_time",
            "store_id",
            "total_amount",
        ]
        invoices = replay.stream("invoices", "arrived_at", *columns, ordered=True)
        replay.play(jobs.start_dedup, invoices, deduped_table)
        return deduped_table.read().select(columns)


def dedup_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop deliveries that arrive within an hour of the previous one with the same invoice number.

    Most redeliveries arrive within minutes, so a one-hour horizon catches them while keeping
    state bounded. A duplicate that arrives after a longer gap is emitted again.
    """
    with Replay(spark, data_dir) as replay:
        deduped_table = AppendTable(replay.output("invoices"))
        columns = ["arrival_id", "arrived_at", "invoice_number", "total_amount"]
        invoices = replay.stream("invoices", *columns, ordered=True)
        replay.play(jobs.start_horizon_dedup, invoices, deduped_table)
        return deduped_table.read()


def invoice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert full invoices into a table and return summary columns for each current version.

    The current version is the latest by event time (the POS terminal's clock), so a late-arriving
    older version does not overwrite a correction. Rows with a null invoice number are quarantined.
    """
    with Replay(spark, data_dir) as replay:
        version_table = jobs.version_table(replay.output("invoices"))
        quarantine_table = AppendTable(replay.output("unnumbered"))
        replay.play(
            jobs.start_invoice_upsert,
            replay.stream("invoices"),
            version_table,
            quarantine_table,
        )
        summary_fields = [
            "arrival_id",
            "created_time",
            "store_id",
            "customer_card_no",
            "total_amount",
        ]
        current_columns = [f"current.{name}" for name in summary_fields]
        return version_table.read().select(
            "invoice_number", *current_columns, "deliveries"
        )


def corrected_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and taxes by day and store, counting only each invoice's current version.

    A correction retracts the previous version's amounts, even from a different day or store,
    so the totals are suitable for tax reporting.
    """
    with Replay(spark, data_dir) as replay:
        sales_table = jobs.booked_sales_table(replay.output("daily-sales"))
        replay.play(
            jobs.start_corrected_sales,
            replay.stream("invoices", *BOOKED_COLUMNS),
            sales_table,
        )
        return daily_sales(sales_table.read())
