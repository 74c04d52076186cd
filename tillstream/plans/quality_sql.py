"""DuckDB reference queries for the ``quality`` plans."""

from tillstream.plans import feeds_sql as feeds
from tillstream.schemas import ADDRESS, INVOICE_SCHEMA, LINE_ITEM_SCHEMA

FILE_INTAKE_LEDGER = f"""
WITH {feeds.FILE_INVOICES}
SELECT file_name, count(*) AS line_count, count(doc) AS invoice_lines,
    count(*) - count(doc) AS broken_lines,
    coalesce(sum(len(InvoiceLineItems)), 0)::BIGINT AS item_rows, sum(TotalAmount) AS total_amount
FROM file_invoices GROUP BY ALL"""

ROUTE_INVOICES_TO_TOPICS = f"""
WITH {feeds.TOPIC_INVOICES}
SELECT unnest(if(len(wanted) > 0, wanted, ['other'])) AS target_topic, partition_id, msg_offset,
    InvoiceNumber AS key, octet_length(msg_value)::INT AS value_bytes
FROM (SELECT *, list_filter([
          if(DeliveryType = 'HOME-DELIVERY', 'deliveries', NULL),
          if(CustomerType = 'PRIME', 'loyalty', NULL),
          if(broken, 'dead-letters', NULL)], lambda name: name IS NOT NULL) AS wanted
      FROM topic_invoices)"""

QUARANTINE_INVOICES = f"""
WITH {feeds.TOPIC_INVOICES}
SELECT partition_id, msg_offset, CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN broken THEN 'not_object'
        WHEN coalesce(InvoiceNumber, '') = '' THEN 'no_number'
        WHEN CreatedTime IS NULL THEN 'no_time'
        WHEN TotalAmount IS NULL THEN 'no_amount'
        WHEN coalesce(len(InvoiceLineItems), 0) = 0 THEN 'no_items'
        ELSE 'ok' END AS verdict,
    InvoiceNumber, octet_length(msg_value)::INT AS value_bytes
FROM topic_invoices"""

REPAIR_DRIFTED_INVOICES = rf"""
WITH {feeds.TOPIC_INVOICES}, sent AS (
    SELECT partition_id, msg_offset, InvoiceNumber,
        doc->>'TotalAmount' AS total, json_type(doc->'TotalAmount') AS total_kind,
        doc->>'NumberOfItems' AS items, json_type(doc->'NumberOfItems') AS items_kind
    FROM topic_invoices WHERE NOT broken)
SELECT partition_id, msg_offset, InvoiceNumber,
    CASE WHEN total_kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR total SIMILAR TO '-?\d+(\.\d+)?'
         THEN total::DOUBLE END AS TotalAmount,
    CASE WHEN items_kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND TRY_CAST(items AS DOUBLE) % 1 = 0
         THEN TRY_CAST(items::DOUBLE AS INT) END AS NumberOfItems,
    CASE WHEN total IS NOT NULL AND TotalAmount IS NULL THEN 'lost'
         WHEN items IS NOT NULL AND NumberOfItems IS NULL THEN 'lost'
         WHEN total_kind = 'VARCHAR' OR items_kind = 'DOUBLE' THEN 'repaired'
         ELSE 'unchanged' END AS outcome
FROM sent"""

# Recursively list every field in `documents`; `route` encodes the JSON types of its ancestors.
_FIELDS_CTE = """fields AS (
    SELECT id, '' AS path, '' AS route, doc::JSON AS value, 0 AS depth FROM documents
    UNION ALL
    SELECT f.id, if(json_type(f.value) = 'ARRAY', f.path, f.path || '.' || e.key),
        f.route || json_type(f.value)[1], e.value, f.depth + 1
    FROM fields f, json_each(f.value) e WHERE json_type(f.value) IN ('OBJECT', 'ARRAY')
), named AS (
    SELECT id, path[2:] AS field_path, route, CASE json_type(value)
        WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal' WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer' WHEN 'NULL' THEN NULL ELSE lower(json_type(value)) END AS kind
    FROM fields WHERE route LIKE '%O')"""

INFER_INVOICE_SCHEMA = f"""
WITH RECURSIVE documents AS (SELECT 0 AS id, line_text AS doc FROM {feeds.FILE_OBJECTS}), {_FIELDS_CTE},
typed AS (
    SELECT field_path, CASE string_agg(DISTINCT kind, ',' ORDER BY kind)
        WHEN 'integer' THEN 'bigint' WHEN 'decimal' THEN 'double'
        WHEN 'decimal,integer' THEN 'double' WHEN 'boolean' THEN 'boolean'
        WHEN 'object' THEN 'struct' WHEN 'array' THEN 'array' ELSE 'string' END AS field_type
    FROM named GROUP BY field_path)
FROM typed t WHERE NOT EXISTS (
    FROM typed up
    WHERE up.field_type = 'string' AND starts_with(t.field_path, up.field_path || '.'))"""

_SCHEMAS_BY_PREFIX = {
    "": INVOICE_SCHEMA,
    "DeliveryAddress.": ADDRESS,
    "InvoiceLineItems.": LINE_ITEM_SCHEMA,
}
_DECLARED_FIELDS = ", ".join(
    f"('{prefix}{field.name}', '{field.dataType.typeName()}')"
    for prefix, schema in _SCHEMAS_BY_PREFIX.items()
    for field in schema
)

SCHEMA_DRIFT_REPORT = f"""
WITH RECURSIVE {feeds.TOPIC_INVOICES}, documents AS (
    SELECT struct_pack(day := {feeds.utc("appended_at")}::DATE, partition_id, msg_offset) AS id, doc
    FROM topic_invoices
), {_FIELDS_CTE}
SELECT id.day AS arrival_date, field_path, kind AS json_kind, declared_type IS NOT NULL AS declared,
    count(DISTINCT id) AS records
FROM named LEFT JOIN (VALUES {_DECLARED_FIELDS}) d(field_path, declared_type) USING (field_path)
WHERE kind IS NOT NULL
    AND (route = 'O' OR (route = 'OO' AND field_path LIKE 'DeliveryAddress.%')
         OR (route = 'OAO' AND field_path LIKE 'InvoiceLineItems.%'))
    AND concat(declared_type, ':', kind) NOT IN ('string:string', 'integer:integer', 'long:integer',
        'double:integer', 'double:decimal', 'struct:object', 'array:array')
GROUP BY ALL"""

INVOICE_AMOUNT_AUDIT = f"""
WITH {feeds.SOLD_ITEMS}, checks (arrival_id, rule, item_no, invoice_number, stated, expected) AS (
    SELECT arrival_id, 'line', item_no, invoice_number, total_value, item_price * item_qty
    FROM sold_items
    UNION ALL
    SELECT arrival_id, unnest(['total', 'count', 'cgst', 'sgst', 'cess']), 0, invoice_number,
        unnest([total_amount, number_of_items, cgst, sgst, cess]),
        unnest([coalesce(list_sum(list_transform(line_items, lambda item: item.total_value)), 0),
                coalesce(len(line_items), 0),
                total_amount * 0.025, total_amount * 0.025, total_amount * 0.00125])
    FROM invoices)
FROM checks WHERE expected IS NOT NULL AND (stated IS NULL OR abs(stated - expected) > 0.01)"""

TOPIC_OFFSET_AUDIT = """
WITH logs AS (
    SELECT 'invoice_topic' AS source, * FROM invoice_topic
    UNION ALL SELECT 'item_topic', * FROM item_topic
    UNION ALL SELECT 'item_csv_topic', * FROM item_csv_topic
    UNION ALL SELECT 'reward_topic', * FROM reward_topic)
SELECT source, partition_id, count(*) AS records,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (gap > 0) AS gaps, coalesce(max(gap), 0) AS longest_gap,
    count(msg_value) - count(DISTINCT msg_value) AS repeated_values
FROM (SELECT *, msg_offset - 1
          - lag(msg_offset) OVER (PARTITION BY source, partition_id ORDER BY msg_offset) AS gap
      FROM logs)
GROUP BY ALL"""

RECONCILE_FILES_WITH_TOPIC = f"""
WITH {feeds.FILE_INVOICES}, {feeds.TOPIC_INVOICES}
SELECT InvoiceNumber, coalesce(f.copies, 0) AS file_copies, coalesce(t.copies, 0) AS topic_copies,
    f.amount AS file_amount, t.amount AS topic_amount,
    CASE WHEN t.copies IS NULL THEN 'file_only' WHEN f.copies IS NULL THEN 'topic_only'
         WHEN f.amount IS NOT DISTINCT FROM t.amount THEN 'same' ELSE 'different' END AS finding
FROM (SELECT InvoiceNumber, count(*) AS copies,
          last(TotalAmount ORDER BY landed_at, file_name, line_no) AS amount
      FROM file_invoices WHERE InvoiceNumber IS NOT NULL GROUP BY ALL) f
FULL JOIN (SELECT InvoiceNumber, count(*) AS copies,
               last(TotalAmount ORDER BY {feeds.TOPIC_ORDER}) AS amount
           FROM topic_invoices WHERE InvoiceNumber IS NOT NULL GROUP BY ALL) t
USING (InvoiceNumber)"""

TILL_CLOCK_AUDIT = f"""
WITH {feeds.SALES}, readings AS (
    SELECT *, coalesce(abs(created_time::HUGEINT - epoch_us(arrived) // 1000000) <= 86400, false)
        AS counts_seconds
    FROM sales)
SELECT store_id, pos_id, count(*) FILTER (timely) AS timely,
    count(*) FILTER (NOT counts_seconds AND event_time < arrived - INTERVAL 2 HOUR) AS late,
    count(*) FILTER (event_time > arrived + INTERVAL 5 MINUTE) AS ahead,
    count(*) FILTER (counts_seconds) AS in_seconds, count(*) FILTER (event_time IS NULL) AS unset
FROM readings GROUP BY store_id, pos_id"""

PLACES_BY_CARD = f"""
WITH {feeds.TOPIC_INVOICES}
SELECT CustomerCardNo AS key, CASE WHEN CustomerCardNo IS NOT NULL THEN row_number() OVER (
        PARTITION BY CustomerCardNo ORDER BY {feeds.TOPIC_ORDER}) END AS key_place,
    sha256(msg_value) AS value_sha256
FROM topic_invoices"""
