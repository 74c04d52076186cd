"""Daily sales totals that reflect invoice corrections.

Subtracting a superseded amount from a floating-point sum would leave rounding error. Instead, each
invoice has an entry in its (day, store) group, and a group's totals are recomputed whenever one of
its entries changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    max_by,
    struct,
    when,
)

from tillstream.functions.clock import event_time, utc_date
from tillstream.operators.dedup import INVOICE_VERSION_ORDER

GROUP = ["sale_date", "store_id"]
_AMOUNT_COLUMNS = {
    "revenue": "total_amount",
    "cgst": "cgst",
    "sgst": "sgst",
    "cess": "cess",
}
BOOKED_COLUMNS = [
    "invoice_number",
    *INVOICE_VERSION_ORDER,
    "store_id",
    *_AMOUNT_COLUMNS.values(),
]


def entries(invoices: DataFrame) -> DataFrame:
    """Return one row per invoice and group it has ever belonged to.

    ``amounts`` is set only for the invoice's current group, so on a stream in update mode a
    correction also nulls out the entry it supersedes.
    """
    group = struct(utc_date(event_time()).alias("sale_date"), "store_id")
    version = struct(
        group.alias("group"), struct(*_AMOUNT_COLUMNS.values()).alias("amounts")
    )
    latest_versions = (
        invoices.filter(isnotnull("invoice_number"))
        .groupBy("invoice_number")
        .agg(
            max_by(version, struct(*INVOICE_VERSION_ORDER)).alias("current"),
            collect_set(group).alias("groups"),
        )
    )
    amounts = when(col("group") == col("current.group"), col("current.amounts"))
    exploded = latest_versions.withColumn("group", explode("groups"))
    return exploded.select("group.*", "invoice_number", amounts.alias("amounts"))


def aggregate_group_totals(stored_entries: DataFrame) -> DataFrame:
    sums = [
        F.sum(col("amounts")[column]).alias(name)
        for name, column in _AMOUNT_COLUMNS.items()
    ]
    return stored_entries.groupBy(*GROUP).agg(
        count("amounts").alias("invoice_count"), *sums
    )


def daily_sales(booked: DataFrame) -> DataFrame:
    """Return the stored ``aggregate_group_totals`` rows, excluding groups emptied by corrections."""
    return booked.filter("invoice_count > 0")
