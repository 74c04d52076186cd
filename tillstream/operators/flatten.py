"""Convert between nested invoices and flat line item rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tillstream.functions.avro_codec import AvroSchema
from tillstream.functions.json_codec import to_json_object, parse_objects
from tillstream.operators.decode import (
    decode_avro,
    decode_csv,
    decode_invoice,
    filter_readable,
)
from tillstream.schemas import (
    ADDRESS,
    FLAT_ITEM_SCHEMA,
    INVOICE_SCHEMA,
    LINE_ITEM_SCHEMA,
    prune_schema,
)
from tillstream.sources.feeds import SCHEMAS
from tillstream.sources.topics import ARRIVAL_ORDER_COLUMNS

# Items for sales reporting include the payment method instead of the loyalty card.
SALES_ITEM_COLUMNS = [
    "InvoiceNumber",
    "CreatedTime",
    "StoreID",
    "PosID",
    "CustomerType",
    "PaymentMethod",
    "DeliveryType",
    "City",
    "State",
    "PinCode",
    *LINE_ITEM_SCHEMA.names,
]
SALES_ITEM_COLUMNS_WITHOUT_STORE = [
    name for name in SALES_ITEM_COLUMNS if name != "StoreID"
]


def flatten(invoices: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode ``InvoiceLineItems`` into one row per item, dropping invoices without items.

    ``columns`` may include line item fields, address fields, ``item_no`` (the item's 1-based
    position), or any column of ``invoices``.
    """

    def resolve_column(name: str) -> Column:
        if name in LINE_ITEM_SCHEMA.names:
            return col("item")[name]
        if name in ADDRESS.names:
            return col("DeliveryAddress")[name]
        return col("place") + 1 if name == "item_no" else col(name)

    items = invoices.select("*", posexplode("InvoiceLineItems").alias("place", "item"))
    return items.select(*[resolve_column(name).alias(name) for name in columns])


def topic_items(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten a topic of JSON invoices, decoding only the fields needed for ``columns``."""
    fields = {*columns, "ItemCode"}
    return flatten(decode_invoice(records, fields), columns)


def flatten_file_lines(
    lines: DataFrame, columns: Sequence[str], schema: StructType = INVOICE_SCHEMA
) -> DataFrame:
    """Parse and flatten the lines of landed files. Each line may contain an array of invoices."""
    invoices = parse_objects(
        col("line_text"), prune_schema(schema, {*columns, "ItemCode"})
    )
    return flatten(lines.select("file_name", inline(invoices)), columns)


def line_items(
    invoices: DataFrame, *fields: str, keep_empty: bool = False
) -> DataFrame:
    """Explode the typed invoice feed into one row per line item, with ``item_no`` and item fields.

    Pass the required ``fields`` to enable nested column pruning; otherwise Spark reads every field
    when more than one is used. With ``keep_empty``, an invoice without items is kept as one row
    with ``item_no`` 0.
    """
    field_arrays = [col(f"line_items.{name}").alias(name) for name in fields]
    item_array = arrays_zip(*field_arrays) if fields else col("line_items")
    explode_fn = posexplode_outer if keep_empty else posexplode
    items = invoices.select("*", explode_fn(item_array).alias("place", "item"))
    numbered = items.withColumn("item_no", coalesce(col("place") + 1, lit(0)))
    return numbered.select("*", "item.*").drop("line_items", "place", "item")


def to_payload_fields(invoices: DataFrame) -> DataFrame:
    """Rename and cast the typed invoice feed's columns to match the JSON invoice schema."""
    feed_columns = SCHEMAS["invoices"].names[-len(INVOICE_SCHEMA) :]
    return invoices.select(
        *[
            col(name).cast(f.dataType).alias(f.name)
            for name, f in zip(feed_columns, INVOICE_SCHEMA)
        ]
    )


def to_invoice_records(invoices: DataFrame) -> DataFrame:
    """Serialize the typed invoice feed to JSON records keyed by invoice number."""
    value = to_json_object(*INVOICE_SCHEMA.names).alias("value")
    return to_payload_fields(invoices).select(col("InvoiceNumber").alias("key"), value)


def union_items(
    json_invoices: DataFrame,
    avro_items: DataFrame,
    csv_items: DataFrame,
    schema: AvroSchema,
) -> DataFrame:
    """Union the decodable items of three topics into one schema, with their source in ``feed``."""
    feeds = {
        "json": topic_items(json_invoices, FLAT_ITEM_SCHEMA.names),
        "avro": filter_readable(decode_avro(avro_items, schema)),
        "csv": filter_readable(decode_csv(csv_items)),
    }
    labelled = [
        items.select(lit(feed).alias("feed"), *FLAT_ITEM_SCHEMA.names)
        for feed, items in feeds.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def nest_items_by_invoice(items: DataFrame) -> DataFrame:
    """Nest decoded item records by invoice number and creation time, in arrival order.

    Each invoice becomes one row, so a group is never larger than its output row.
    """
    sort_key = struct(*ARRIVAL_ORDER_COLUMNS).alias("order")
    sortable_item = struct(sort_key, struct(*LINE_ITEM_SCHEMA.names).alias("item"))
    invoices = (
        items.filter(isnotnull("InvoiceNumber"))
        .groupBy("InvoiceNumber", "CreatedTime")
        .agg(
            min_by(struct("StoreID", "CustomerCardNo"), sort_key).alias("first"),
            F.sum("TotalValue").alias("TotalAmount"),
            sort_array(collect_list(sortable_item)).alias("lines"),
        )
    )
    return invoices.select(
        "InvoiceNumber",
        "CreatedTime",
        "first.*",
        size("lines").alias("NumberOfItems"),
        "TotalAmount",
        col("lines.item").alias("InvoiceLineItems"),
    )
