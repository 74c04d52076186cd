"""DuckDB reference queries for the ``rules`` plans."""

from tillstream.plans import feeds_sql as feeds

MAP_INVOICES = f"""
WITH {feeds.SALES}
SELECT arrival_id, invoice_number,
    repeat('*', length(customer_card_no) - 4) || right(customer_card_no, 4) AS masked_card,
    total_amount + coalesce(cgst, 0) + coalesce(sgst, 0) + coalesce(cess, 0) AS gross_amount,
    event_time AS created_at
FROM sales"""

FLAT_MAP_TAX_LINES = """
FROM (SELECT arrival_id, unnest(['CGST', 'SGST', 'CESS']) AS tax, invoice_number, store_id,
          unnest([cgst, sgst, cess]) AS amount
      FROM invoices)
WHERE amount != 0"""

FILTER_HOME_DELIVERIES = """
SELECT arrival_id, invoice_number, store_id, total_amount,
    address_line, city, pin_code, contact_number
FROM (SELECT *, unnest(delivery_address) FROM invoices)
WHERE delivery_type = 'HOME-DELIVERY' AND total_amount > 0
    AND address_line != '' AND pin_code != ''"""

REDUCE_INVOICE_TOTALS = """
SELECT count(*) AS invoice_count, count(total_amount) AS priced, sum(total_amount) AS revenue,
    min(total_amount) AS least_amount, max(total_amount) AS greatest_amount,
    first(arrival_id ORDER BY total_amount DESC, arrival_id) FILTER (total_amount IS NOT NULL)
        AS greatest_arrival_id
FROM invoices"""

COUNT_BY_VALUE_CITIES = """
SELECT delivery_address.city AS city, count(*) AS occurrences FROM invoices GROUP BY ALL"""

REDUCE_BY_KEY_ITEMS = f"""
WITH {feeds.SOLD_ITEMS}
SELECT item_code, count(*) AS item_rows, sum(item_qty)::BIGINT AS quantity,
    sum(total_value) AS revenue, min(item_price) AS least_price, max(item_price) AS greatest_price
FROM sold_items GROUP BY item_code"""

STORE_RECORD_SALES = """
SELECT store_id, max(total_amount) AS record,
    list(total_amount ORDER BY total_amount DESC)[2] AS runner_up
FROM invoices WHERE total_amount IS NOT NULL GROUP BY store_id"""

REDUCE_RECORD_BASKETS = """
WITH best_by_size AS (
    SELECT arrival_id, total_amount, coalesce(len(line_items), 0)::INT AS item_count
    FROM invoices WHERE total_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_count ORDER BY total_amount DESC, arrival_id) = 1)
FROM best_by_size own WHERE NOT EXISTS (
    FROM best_by_size WHERE item_count > own.item_count AND total_amount >= own.total_amount)"""
