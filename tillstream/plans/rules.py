"""Business rules applied to the invoice stream with generic map, filter and reduce operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    inline,
    lit,
    min_by,
    nullif,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from tillstream.functions.clock import event_time
from tillstream.functions.text import mask_text
from tillstream.jobs.summaries import start_fold, start_whole_fold, store_table
from tillstream.operators import functional
from tillstream.operators.flatten import line_items
from tillstream.operators.quality import TAX_RATES
from tillstream.schemas import DOUBLE, LONG, STRING, record
from tillstream.sources.replay import Replay
from tillstream.storage.tables import SnapshotTable

RECEIPT_SCHEMA = record(
    arrival_id=LONG,
    invoice_number=STRING,
    masked_card=STRING,
    gross_amount=DOUBLE,
    created_at=TimestampType(),
)
TAX_LINE_SCHEMA = record(
    arrival_id=LONG, tax=STRING, invoice_number=STRING, store_id=STRING, amount=DOUBLE
)


def map_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each invoice to a shareable receipt with a masked card number and tax-inclusive total.

    All but the last four characters of the card become asterisks. Null taxes are treated as zero.
    """

    def build_receipt(invoice: Column) -> Column:
        return struct(
            invoice.arrival_id,
            invoice.invoice_number,
            mask_text(invoice.customer_card_no),
            sum((zeroifnull(invoice[tax]) for tax in TAX_RATES), invoice.total_amount),
            event_time(invoice.created_time),
        )

    with Replay(spark, data_dir) as replay:
        return replay.appended(
            functional.map_rows(
                replay.stream("invoices"), build_receipt, RECEIPT_SCHEMA
            )
        )


def flat_map_tax_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each invoice into one row per tax charged.

    Accounting requires a separate line per tax. Amounts are passed through unchanged; null and zero
    amounts produce no row.
    """

    def build_tax_lines(invoice: Column) -> Column:
        def build_tax_line(tax: str) -> Column:
            id_columns = [invoice.invoice_number, invoice.store_id]
            line = struct(
                invoice.arrival_id, lit(tax.upper()), *id_columns, invoice[tax]
            )
            return when(invoice[tax] != 0, line.cast(TAX_LINE_SCHEMA))

        return array(*map(build_tax_line, TAX_RATES))

    with Replay(spark, data_dir) as replay:
        invoices_df = replay.stream("invoices")
        return replay.appended(
            functional.flat_map_rows(invoices_df, build_tax_lines, TAX_LINE_SCHEMA)
        )


def filter_home_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatchable home deliveries: those with a positive total, street and postal code.

    Each row includes the fields needed for the shipping label. Refunds are excluded.
    """

    def can_dispatch(invoice: Column) -> Column:
        return (
            (invoice.delivery_type == "HOME-DELIVERY")
            & (invoice.total_amount > 0)
            & (invoice.delivery_address.address_line != "")
            & (invoice.delivery_address.pin_code != "")
        )

    address_fields = ["address_line", "city", "pin_code", "contact_number"]
    columns = ["arrival_id", "invoice_number", "store_id", "total_amount"]
    columns += [f"delivery_address.{field}" for field in address_fields]
    with Replay(spark, data_dir) as replay:
        deliveries_df = functional.filter_rows(replay.stream("invoices"), can_dispatch)
        return replay.appended(deliveries_df.select(columns))


def reduce_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the invoice stream into one row, including the largest invoice's arrival ID.

    These are the feed's control totals, so every record counts, including duplicates and refunds.
    """
    amount = col("total_amount")
    sort_key = when(amount.isNotNull(), struct(-amount, "arrival_id"))
    aggregations = {
        "invoice_count": count("*"),
        "priced": count(amount),
        "revenue": F.sum(amount),
        "least_amount": F.min(amount),
        "greatest_amount": F.max(amount),
        "greatest_arrival_id": min_by("arrival_id", sort_key),
    }
    with Replay(spark, data_dir) as replay:
        return replay.completed(
            functional.reduce_rows(replay.stream("invoices"), aggregations)
        )


def count_by_value_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices by delivery city.

    Shows delivery destinations and spelling variants. Invoices with no city are grouped under null.
    """
    with Replay(spark, data_dir) as replay:
        counts_df = functional.count_by_value(
            replay.stream("invoices"), "delivery_address.city"
        )
        return replay.updated(counts_df, "city")


def reduce_by_key_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running quantity, revenue and price range per item code.

    A wide price range suggests pricing errors at the till. Items with no code are grouped under null.
    """
    aggregations = {
        "item_rows": count("*"),
        "quantity": F.sum("item_qty"),
        "revenue": F.sum("total_value"),
        "least_price": F.min("item_price"),
        "greatest_price": F.max("item_price"),
    }
    fields = ["item_code", "item_qty", "item_price", "total_value"]
    with Replay(spark, data_dir) as replay:
        items_df = line_items(replay.stream("invoices"), *fields)
        return replay.updated(
            functional.reduce_by_key(items_df, ["item_code"], aggregations), "item_code"
        )


def store_record_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the two largest invoice totals for each store.

    A maximum far above the runner-up is usually a data entry error. Streaming DataFrames do not
    support ranking functions, so this uses a custom reducer that merges two partial results.
    """

    def merge_top_two(left: pa.Table, right: pa.Table) -> dict[str, np.ndarray]:
        ranked = np.sort(
            [
                table[name]
                for table in (left, right)
                for name in ("record", "runner_up")
            ],
            0,
        )
        return {"record": ranked[-1], "runner_up": ranked[-2]}

    sentinel = lit(-np.inf)
    with Replay(spark, data_dir) as replay:
        top_sales_table = store_table(replay.output("records"))
        priced_df = replay.stream("invoices", "store_id", "total_amount").dropna(
            subset="total_amount"
        )
        sales_df = priced_df.toDF("store_id", "record").withColumn(
            "runner_up", sentinel
        )
        replay.play(start_fold, sales_df, merge_top_two, top_sales_table)
        return top_sales_table.read().withColumn(
            "runner_up", nullif("runner_up", sentinel)
        )


def reduce_record_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto frontier of baskets by amount and item count; ties keep the first arrival.

    These outliers are candidates for manual review. No built-in aggregate computes the frontier, so
    the whole stream is reduced with a custom function that merges two partial frontiers.
    """

    def merge_frontiers(left: pa.Table, right: pa.Table) -> dict[str, pa.Array]:
        frontiers = [table["baskets"].combine_chunks() for table in (left, right)]
        baskets = pa.concat_arrays([frontier.flatten() for frontier in frontiers])
        row_ids = np.concatenate(
            [frontier.value_parent_indices() for frontier in frontiers]
        )
        arrival_ids, amounts, item_counts = (
            field.to_numpy() for field in baskets.flatten()
        )
        order = np.lexsort((arrival_ids, -amounts, -item_counts, row_ids))
        # Scanning by descending item count, keep a basket only if its amount exceeds all earlier ones.
        amount_ranks = (
            row_ids * len(baskets) + np.unique(amounts, return_inverse=True)[1]
        )[order]
        frontier_indices = order[
            amount_ranks > np.maximum.accumulate(np.append(-1, amount_ranks[:-1]))
        ]
        offsets = np.searchsorted(
            row_ids[frontier_indices], np.arange(len(left) + 1)
        ).astype(np.int32)
        return {
            "baskets": pa.ListArray.from_arrays(offsets, baskets.take(frontier_indices))
        }

    with Replay(spark, data_dir) as replay:
        frontier_table = SnapshotTable(replay.output("record-baskets"))
        item_count = zeroifnull(array_size("line_items.item_qty")).alias("item_count")
        basket = array(struct("arrival_id", "total_amount", item_count)).alias(
            "baskets"
        )
        baskets_df = (
            replay.stream("invoices").dropna(subset="total_amount").select(basket)
        )
        replay.play(start_whole_fold, baskets_df, merge_frontiers, frontier_table)
        return frontier_table.read().select(inline("baskets"))
