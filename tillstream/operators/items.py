"""Enrich line items with master data and rank best sellers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull, zeroifnull

from tillstream.functions.clock import event_time, utc_date
from tillstream.operators.flatten import line_items
from tillstream.operators.joins import lookup
from tillstream.operators.ranking import top_per_group

STORE_DAY_KEY = ["sale_date", "store_id"]


def enrich_line_items(
    invoices: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Left-join line items to the store and product dimensions, keeping unmatched items."""
    items = line_items(invoices, "item_code", "total_value").select(
        "arrival_id", "item_no", "store_id", "item_code", "total_value"
    )
    store_columns = ["store_name", "store_state"]
    product_columns = ["category", "list_price"]
    with_store = lookup(items, stores.select("store_id", *store_columns), "store_id")
    enriched = lookup(
        with_store, products.select("item_code", *product_columns), "item_code"
    )
    return enriched.select(*items.columns, *store_columns, *product_columns)


def select_item_quantities(invoices: DataFrame) -> DataFrame:
    """Select the sale date, store, code and quantity of line items with a non-null date and code."""
    dated_invoices = invoices.withColumn("sale_date", utc_date(event_time())).filter(
        isnotnull("sale_date")
    )
    items = line_items(dated_invoices, "item_code", "item_qty").filter(
        isnotnull("item_code")
    )
    return items.select(
        *STORE_DAY_KEY, "item_code", zeroifnull("item_qty").alias("quantity")
    )


def aggregate_daily_quantities(item_quantities: DataFrame) -> DataFrame:
    """Sum the net quantity per day, store and item."""
    return item_quantities.groupBy(*STORE_DAY_KEY, "item_code").agg(
        F.sum("quantity").alias("quantity")
    )


def best_sellers(quantities: DataFrame, limit: int = 5) -> DataFrame:
    top_items = top_per_group(
        quantities, STORE_DAY_KEY, [desc("quantity"), "item_code"], limit
    )
    return top_items.select(*STORE_DAY_KEY, "place", "item_code", "quantity")
