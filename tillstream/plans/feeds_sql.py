"""DuckDB table expressions that decode the feeds, shared by the other ``*_sql`` modules.

They favor simplicity over performance, including pairwise joins and global sorts, and share no
logic with the Spark code. Timestamps are returned in UTC without a time zone.
"""

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tillstream.schemas import (
    BALANCE_SCHEMA,
    DOUBLE,
    FLAT_ITEM_SCHEMA,
    INVOICE_SCHEMA,
    STRING,
)


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def json_document(text: str) -> str:
    """Build SQL that returns ``text`` if it is a single valid JSON object, otherwise null."""
    is_object = f"json_valid({text}) AND ltrim({text}, E' \\t\\r\\n') LIKE '{{%'"
    return f"CASE WHEN {is_object} THEN {text} END"


def _extract_field(value: str, field: StructField) -> str:
    return _cast_json(f"({value}->'{field.name}')", field.dataType)


def _cast_json(value: str, data_type: DataType) -> str:
    """Build SQL that casts the JSON ``value`` to ``data_type``, or to null on a type mismatch."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{field.name} := {_extract_field(value, field)}" for field in data_type
        )
        return f"CASE WHEN json_type({value}) = 'OBJECT' THEN struct_pack({fields}) END"
    if isinstance(data_type, ArrayType):
        elements = f"json_extract({value}, '$[*]')"
        invalid_elements = (
            f"list_filter({elements}, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))"
        )
        return f"""CASE WHEN json_type({value}) = 'ARRAY' AND len({invalid_elements}) = 0
            THEN list_transform({elements}, lambda e: {_cast_json("e", data_type.elementType)}) END"""
    if data_type == STRING:
        return f"({value}->>'$')"
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if data_type == DOUBLE else "")
    cast_expr = f"TRY_CAST({value}->>'$' AS {data_type.simpleString()})"
    return f"CASE WHEN json_type({value}) IN ({json_types}) THEN {cast_expr} END"


def _json_feed_cte(name: str, table: str, payload_expr: str, schema: StructType) -> str:
    fields = ", ".join(
        f"{_extract_field('doc', field)} AS {field.name}" for field in schema
    )
    return f"""{name} AS (
        SELECT *, doc IS NULL AS broken, {fields}
        FROM (SELECT *, {payload_expr} AS payload, {json_document("payload")} AS doc FROM {table}))"""


def line_items_subquery(invoices_table: str) -> str:
    """Build a subquery that explodes decoded JSON invoices into one row per line item."""
    return f"""(
        SELECT * EXCLUDE (item), unnest(item), unnest(DeliveryAddress)
        FROM (SELECT *, unnest(InvoiceLineItems) AS item,
                     generate_subscripts(InvoiceLineItems, 1)::INT AS item_no FROM {invoices_table}))"""


FLAT_ITEM_COLUMNS = ", ".join(FLAT_ITEM_SCHEMA.names)
TOPIC_ORDER = "appended_at, partition_id, msg_offset"

TOPIC_INVOICES = _json_feed_cte(
    "topic_invoices", "invoice_topic", "TRY(decode(msg_value))", INVOICE_SCHEMA
)
FILE_INVOICES = _json_feed_cte(
    "file_invoices", "invoice_files", "line_text", INVOICE_SCHEMA
)
BALANCE_RECORDS = _json_feed_cte(
    "balance_records", "reward_topic", "TRY(decode(msg_value))", BALANCE_SCHEMA
)
TOPIC_ITEMS = (
    f"{TOPIC_INVOICES}, topic_items AS {line_items_subquery('topic_invoices')}"
)

# One row per JSON object in the invoice files; a line may contain an array of objects.
FILE_OBJECTS = """(
    SELECT file_name, unnest(objects) AS line_text
    FROM (SELECT file_name,
                 CASE WHEN NOT json_valid(line_text) THEN []
                      WHEN json_type(line_text) = 'ARRAY' THEN json_extract(line_text, '$[*]')
                      ELSE [line_text::JSON] END AS objects FROM invoice_files)
    WHERE len(list_filter(objects, lambda e: json_type(e) != 'OBJECT')) = 0)"""
LISTED_FILE_INVOICES = _json_feed_cte(
    "file_invoices", FILE_OBJECTS, "line_text::VARCHAR", INVOICE_SCHEMA
)

_FLAT_FIELDS = ", ".join(
    f"fields[{index}]::{field.dataType.simpleString()} AS {field.name}"
    for index, field in enumerate(FLAT_ITEM_SCHEMA, 1)
)
_FLAT_TYPES = [field.dataType.simpleString() for field in FLAT_ITEM_SCHEMA]

# Each recursive step consumes one field from the start of the hex-encoded payload.
AVRO_RECORDS = f"""avro_records AS MATERIALIZED (
    WITH RECURSIVE steps AS (
        SELECT partition_id, msg_offset, hex(msg_value) AS rest, []::VARCHAR[] AS fields
        FROM item_topic
        UNION ALL
        SELECT partition_id, msg_offset, rest[used + 1:], list_append(fields, CASE
            WHEN branch = '02' THEN NULL
            WHEN kind = 'string' THEN decode(unhex(rest[len(varint) + 3:used]))
            WHEN kind = 'double' THEN unhex(array_to_string(list_reverse(
                regexp_extract_all(rest[3:18], '..')), ''))::BIT::DOUBLE::VARCHAR
            ELSE number::VARCHAR END)
        FROM (
            SELECT *, {_FLAT_TYPES}[len(fields) + 1] AS kind, rest[1:2] AS branch,
                nullif(regexp_extract(rest[3:], '^(?:[89A-F].){{0,9}}[0-7].'), '') AS varint,
                list_sum(list_transform(regexp_extract_all(varint, '..'),
                    lambda b, i: (('0x' || b)::INT & 127)::HUGEINT << (7 * (i - 1)))) AS zigzag,
                if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS number,
                TRY_CAST(CASE WHEN branch = '02' THEN 2 WHEN kind = 'double' THEN 18
                    WHEN kind != 'string' THEN 2 + len(varint)
                    WHEN number >= 0 THEN 2 + len(varint) + 2 * number END AS BIGINT) AS used
            FROM steps)
        WHERE kind IS NOT NULL AND branch IN ('00', '02') AND used <= len(rest))
    SELECT item_topic.*, fields IS NULL AS broken, {_FLAT_FIELDS}
    FROM item_topic
    LEFT JOIN (FROM steps WHERE len(fields) = {len(FLAT_ITEM_SCHEMA)}) USING (partition_id, msg_offset))"""

CSV_RECORDS = rf"""csv_records AS MATERIALIZED (
    SELECT partition_id, msg_offset, fields IS NULL AS broken, {_FLAT_FIELDS}
    FROM (
        SELECT *, TRY(decode(msg_value)) || ',' AS line,
            regexp_extract_all(line, '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw,
            list_transform(raw,
                lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS plain,
            list_filter(list_zip(plain, {_FLAT_TYPES}), lambda f: NOT CASE f[2]
                WHEN 'string' THEN true
                WHEN 'double' THEN f[1] SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                ELSE f[1] SIMILAR TO '[+-]?\d+' AND TRY_CAST(f[1] AS HUGEINT)
                    BETWEEN -(1::HUGEINT << if(f[2] = 'int', 31, 63))
                    AND (1::HUGEINT << if(f[2] = 'int', 31, 63)) - 1 END) AS unreadable,
            CASE WHEN len(raw) = {len(FLAT_ITEM_SCHEMA)} AND array_to_string(raw, ',') || ',' = line
                AND len(unreadable) = 0 THEN plain END AS fields
        FROM item_csv_topic))"""

_TIMELY_CONDITION = (
    "event_time BETWEEN arrived - INTERVAL 2 HOUR AND arrived + INTERVAL 5 MINUTE"
)

SALES = f"""sales AS (
    SELECT *, {utc("arrived_at")} AS arrived,
        epoch_ms(CASE WHEN created_time BETWEEN 0 AND 4102444799999 THEN created_time END)
            AS event_time,
        event_time::DATE AS sale_date, date_trunc('hour', event_time) AS hour_start,
        {_TIMELY_CONDITION} AS timely
    FROM invoices)"""

SOLD_ITEMS = f"""{SALES}, sold_items AS (
    SELECT * EXCLUDE (item), unnest(item)
    FROM (SELECT *, unnest(line_items) AS item,
                 generate_subscripts(line_items, 1)::INT AS item_no FROM sales))"""

CHARGES = f"""charges AS (
    SELECT DISTINCT *, {utc("arrived_at")} AS arrived, {utc("paid_at")} AS event_time
    FROM payments WHERE {_TIMELY_CONDITION})"""


def in_last_week(table: str, timestamp: str) -> str:
    return f"({utc(timestamp)}::DATE >= (SELECT max({utc(timestamp)}::DATE) - 6 FROM {table}))"
