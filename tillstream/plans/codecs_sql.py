"""DuckDB reference queries for the ``codecs`` plans."""

from pyspark.sql.types import StructField

from tillstream.plans import feeds_sql as feeds
from tillstream.schemas import DOUBLE, FLAT_ITEM_SCHEMA, INVOICE_SCHEMA, STRING


def _varint_hex(int_expr: str) -> str:
    zigzag = (
        f"if({int_expr} >= 0, 2 * {int_expr}::HUGEINT, -2 * {int_expr}::HUGEINT - 1)"
    )
    shifted_values = f"list_transform(range(0, 70, 7), lambda shift: {zigzag} >> shift)"
    return f"""array_to_string(list_transform(
        list_filter({shifted_values}, lambda rest, place: rest > 0 OR place = 1),
        lambda rest: printf('%02X', (rest % 128 + if(rest > 127, 128, 0))::INT)), '')"""


def _avro_hex(field: StructField) -> str:
    if field.dataType == STRING:
        value_hex = f"{_varint_hex(f'strlen({field.name})')} || hex({field.name})"
    elif field.dataType == DOUBLE:
        hex_bytes = f"regexp_extract_all(hex({field.name}::BIT::BLOB), '..')"
        value_hex = f"array_to_string(list_reverse({hex_bytes}), '')"
    else:
        value_hex = _varint_hex(field.name)
    return f"if({field.name} IS NULL, '02', '00' || {value_hex})"


DECODE_INVOICES = f"""
WITH {feeds.TOPIC_INVOICES}
SELECT partition_id, msg_offset, broken, {", ".join(INVOICE_SCHEMA.names)} FROM topic_invoices"""

DECODE_ITEMS_AVRO = f"""
WITH {feeds.AVRO_RECORDS}
SELECT partition_id, msg_offset, decode(msg_key) AS key, broken, {feeds.FLAT_ITEM_COLUMNS}
FROM avro_records"""

DECODE_ITEMS_CSV = f"WITH {feeds.CSV_RECORDS} FROM csv_records"

AVRO_READER_SCHEMA = f"""
WITH {feeds.AVRO_RECORDS}
SELECT partition_id, msg_offset, ItemCode, InvoiceNumber, CustomerCardNo,
    ItemQty::BIGINT AS ItemQty, TotalValue, 'UNKNOWN' AS PaymentMethod
FROM avro_records WHERE NOT broken"""

PUBLISH_ITEMS_AVRO = f"""
WITH {feeds.TOPIC_ITEMS}
SELECT InvoiceNumber AS key, {" || ".join(map(_avro_hex, FLAT_ITEM_SCHEMA))} AS value_hex
FROM topic_items"""

# The next two queries omit the raw value because its quoting and number formatting can vary.
CSV_ITEM_FIELDS = f"""
WITH {feeds.SOLD_ITEMS}
SELECT invoice_number AS key, nullif(invoice_number, '') AS InvoiceNumber,
    created_time AS CreatedTime, nullif(store_id, '') AS StoreID, nullif(pos_id, '') AS PosID,
    nullif(customer_type, '') AS CustomerType, nullif(customer_card_no, '') AS CustomerCardNo,
    nullif(delivery_type, '') AS DeliveryType, nullif(delivery_address.city, '') AS City,
    nullif(delivery_address.state_name, '') AS State,
    nullif(delivery_address.pin_code, '') AS PinCode, nullif(item_code, '') AS ItemCode,
    nullif(item_description, '') AS ItemDescription, item_price AS ItemPrice,
    item_qty AS ItemQty, total_value AS TotalValue
FROM sold_items"""

JSON_INVOICE_FIELDS = """
SELECT invoice_number AS key, created_time AS CreatedTime, total_amount AS TotalAmount,
    delivery_address.address_line AS AddressLine, len(line_items)::INT AS item_count,
    len(list_filter(json_extract(to_json(i), '$.*'), lambda v: v != 'null'))::INT - 2 AS field_count
FROM invoices i"""

TYPED_PAYMENT_FIELDS = f"""
SELECT payment_id, invoice_number, {feeds.utc("paid_at")} AS paid_at,
    {feeds.utc("arrived_at")}::DATE AS arrival_date,
    TRY_CAST(amount::VARCHAR AS DECIMAL(14, 2)) AS amount, outcome = 'APPROVED' AS approved
FROM payments"""
