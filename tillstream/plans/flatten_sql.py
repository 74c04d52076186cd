"""DuckDB reference queries for the ``flatten`` plans."""

from tillstream.plans import feeds_sql as feeds

_COMMON_ITEM_COLUMNS = """PosID, CustomerType, PaymentMethod, DeliveryType, City, State, PinCode,
    ItemCode, ItemDescription, ItemPrice"""

FLATTEN_INVOICE_FILES = f"""
WITH {feeds.LISTED_FILE_INVOICES}
SELECT InvoiceNumber, CreatedTime, StoreID, {_COMMON_ITEM_COLUMNS}, ItemQty::BIGINT AS ItemQty, TotalValue
FROM {feeds.line_items_subquery("file_invoices")}"""

FLATTEN_INVOICE_TOPIC = f"""
WITH {feeds.TOPIC_ITEMS}
SELECT InvoiceNumber, CreatedTime, {_COMMON_ITEM_COLUMNS}, ItemQty, TotalValue FROM topic_items"""

FLATTEN_KEEP_EMPTY = f"""
WITH {feeds.SOLD_ITEMS}
SELECT arrival_id, coalesce(item_no, 0) AS item_no, i.invoice_number, i.store_id,
    i.delivery_address.city, item_code, item_qty, total_value
FROM invoices i LEFT JOIN sold_items USING (arrival_id)"""

REASSEMBLE_INVOICES = f"""
WITH {feeds.AVRO_RECORDS}
SELECT InvoiceNumber, CreatedTime,
    first(StoreID ORDER BY {feeds.TOPIC_ORDER}) AS StoreID,
    first(CustomerCardNo ORDER BY {feeds.TOPIC_ORDER}) AS CustomerCardNo,
    count(*)::INT AS NumberOfItems, sum(TotalValue) AS TotalAmount,
    list(struct_pack(ItemCode, ItemDescription, ItemPrice, ItemQty, TotalValue)
         ORDER BY {feeds.TOPIC_ORDER}) AS InvoiceLineItems
FROM avro_records WHERE InvoiceNumber IS NOT NULL GROUP BY ALL"""

UNION_ITEM_FEEDS = f"""
WITH {feeds.TOPIC_ITEMS}, {feeds.AVRO_RECORDS}, {feeds.CSV_RECORDS}
SELECT 'json' AS feed, {feeds.FLAT_ITEM_COLUMNS} FROM topic_items
UNION ALL SELECT 'avro', {feeds.FLAT_ITEM_COLUMNS} FROM avro_records WHERE NOT broken
UNION ALL SELECT 'csv', {feeds.FLAT_ITEM_COLUMNS} FROM csv_records WHERE NOT broken"""

ENRICH_ITEMS = f"""
WITH {feeds.SOLD_ITEMS}
SELECT arrival_id, item_no, store_id, item_code, total_value,
    store_name, store_state, category, list_price
FROM sold_items LEFT JOIN stores USING (store_id) LEFT JOIN products USING (item_code)"""

SCHEDULED_ITEM_LOAD = f"""
WITH {feeds.SOLD_ITEMS}
SELECT date_trunc('week', arrived)::DATE AS run_week, sale_date,
    count(*) AS item_rows, sum(total_value) AS revenue
FROM sold_items GROUP BY ALL"""

DAILY_ITEM_TOTALS = f"""
WITH {feeds.TOPIC_ITEMS}
SELECT epoch_ms(CASE WHEN CreatedTime BETWEEN 0 AND 4102444799999 THEN CreatedTime END)::DATE
    AS sale_date, count(*) AS item_rows, sum(TotalValue) AS revenue
FROM topic_items GROUP BY ALL"""

CONSUMER_LAG_LOG = f"""
WITH dated AS (SELECT *, {feeds.utc("appended_at")}::DATE AS day FROM invoice_topic)
SELECT batch_day, partition_id, count(*) FILTER (day = batch_day) AS records,
    min(msg_offset) FILTER (day = batch_day) AS first_offset,
    max(msg_offset) FILTER (day = batch_day) AS last_offset,
    max(msg_offset) FILTER (day <= batch_day) AS read_position,
    max(msg_offset) - read_position AS offset_lag
FROM dated, (SELECT DISTINCT day AS batch_day FROM dated) GROUP BY batch_day, partition_id"""
