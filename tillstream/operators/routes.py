"""Reconcile and merge invoices ingested from two sources: files and a topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tillstream.functions.clock import event_time, utc_date
from tillstream.operators.decode import decode_invoice
from tillstream.operators.flatten import flatten
from tillstream.operators.joins import lookup
from tillstream.sources.topics import POSITION_COLUMNS


def copies(
    file_lines: DataFrame, records: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Union the decoded invoices from both sources, dropping those with a null invoice number.

    The ``order`` column sorts file rows before topic rows, and each source by arrival.
    """

    def decode_source(
        df: DataFrame, payload_col: str, is_topic: bool, *order_cols: Column | str
    ) -> DataFrame:
        invoices = decode_invoice(df, ["InvoiceNumber", *fields], payload_col)
        sort_key = struct(lit(is_topic), *order_cols).cast(
            "struct<by_topic boolean, time timestamp, file string, part bigint, place bigint>"
        )
        valid_df = invoices.filter(isnotnull("InvoiceNumber")).withColumn(
            "order", sort_key
        )
        return valid_df.drop(*df.columns, "broken")

    file_df = decode_source(
        file_lines, "line_text", False, "landed_at", "file_name", lit(0), "line_no"
    )
    topic_df = decode_source(
        records, "msg_value", True, "appended_at", lit(""), *POSITION_COLUMNS
    )
    return file_df.unionByName(topic_df)


def reconcile(file_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Report which sources contain each invoice number and whether their latest totals match."""
    source_filters = {"file": ~col("order.by_topic"), "topic": col("order.by_topic")}
    counts = [
        count_if(cond).alias(f"{source}_copies")
        for source, cond in source_filters.items()
    ]
    amounts = [
        max_by("TotalAmount", when(cond, col("order"))).alias(f"{source}_amount")
        for source, cond in source_filters.items()
    ]
    match_status = (
        when(col("topic_copies") == 0, "file_only")
        .when(col("file_copies") == 0, "topic_only")
        .when(col("file_amount").eqNullSafe(col("topic_amount")), "same")
        .otherwise("different")
    )
    by_invoice = copies(file_lines, records, ["TotalAmount"]).groupBy("InvoiceNumber")
    return by_invoice.agg(*counts, *amounts).withColumn("finding", match_status)


def category_sales(
    file_lines: DataFrame, records: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate daily sales by state and category.

    Invoices are deduplicated to their latest record, with the topic taking precedence over files.
    """
    fields = ["CreatedTime", "StoreID", "ItemCode", "TotalValue"]
    invoice_struct = struct("CreatedTime", "StoreID", "InvoiceLineItems")
    invoices = (
        copies(file_lines, records, fields)
        .groupBy("InvoiceNumber")
        .agg(max_by(invoice_struct, "order").alias("last"))
        .select("InvoiceNumber", "last.*")
        .withColumn("sale_date", utc_date(event_time("CreatedTime")))
    )
    states = stores.select(col("store_id").alias("StoreID"), "store_state")
    categories = products.select(col("item_code").alias("ItemCode"), "category")
    items = flatten(
        lookup(invoices, states, "StoreID"),
        ["InvoiceNumber", "sale_date", "store_state", "ItemCode", "TotalValue"],
    )
    group_cols = ["sale_date", "store_state", "category"]
    # Rows are still partitioned by invoice, so counting distinct invoices needs no extra shuffle.
    per_invoice = (
        lookup(items, categories, "ItemCode")
        .groupBy("InvoiceNumber", *group_cols)
        .agg(count("*").alias("item_rows"), F.sum("TotalValue").alias("revenue"))
    )
    return per_invoice.groupBy(*group_cols).agg(
        F.sum("item_rows").alias("item_rows"),
        count("*").alias("invoice_count"),
        F.sum("revenue").alias("revenue"),
    )
