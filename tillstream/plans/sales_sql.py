"""DuckDB reference queries for the ``sales`` plans."""

from tillstream.plans import feeds_sql as feeds

_SALES_AGGREGATES = "count(*) AS invoice_count, sum(total_amount) AS revenue"

STORE_LEADERBOARD = f"""
SELECT store_id, {_SALES_AGGREGATES}, (rank() OVER (ORDER BY count(*) DESC))::INT AS place,
    count(*) / (SELECT count(*) FROM invoices) AS share
FROM invoices GROUP BY store_id"""

STORE_SALES_TUMBLING = f"""
WITH {feeds.SALES}
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end, store_id, {_SALES_AGGREGATES}
FROM sales WHERE timely GROUP BY window_start, store_id"""

STORE_SALES_SLIDING = f"""
WITH {feeds.SALES}
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, store_id, {_SALES_AGGREGATES},
    avg(total_amount) AS mean_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM sales WHERE timely)
GROUP BY window_start, store_id"""

CARD_SESSIONS = f"""
WITH {feeds.SALES}, marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY customer_card_no ORDER BY event_time)
        + INTERVAL 30 MINUTE AS starts
    FROM sales WHERE timely AND customer_card_no != ''
), trips AS (
    SELECT *, count(*) FILTER (starts)
        OVER (PARTITION BY customer_card_no ORDER BY event_time) AS nth
    FROM marked)
SELECT customer_card_no, min(event_time) AS session_start,
    max(event_time) + INTERVAL 30 MINUTE AS session_end, {_SALES_AGGREGATES}
FROM trips GROUP BY customer_card_no, nth"""

CLOSED_WINDOWS_APPEND = f"""
WITH {feeds.SALES},
    taken AS (SELECT *, arrived::DATE AS day FROM sales
              WHERE event_time <= arrived + INTERVAL 5 MINUTE),
    marks AS (SELECT day, max(event_time) - INTERVAL 2 HOUR AS mark FROM taken GROUP BY day),
    closings AS (
        SELECT hour_start, min(day) AS closed_on
        FROM (SELECT DISTINCT hour_start FROM taken)
        JOIN marks ON hour_start + INTERVAL 1 HOUR <= mark GROUP BY hour_start)
SELECT hour_start, store_id, closed_on, {_SALES_AGGREGATES}
FROM taken JOIN closings USING (hour_start) WHERE day <= closed_on GROUP BY ALL"""

LATE_INVOICE_BACKFILL = f"""
WITH {feeds.SALES}
SELECT hour_start, store_id, count(*) FILTER (timely) AS timely_invoices,
    count(*) FILTER (NOT timely) AS late_invoices, sum(total_amount) AS revenue
FROM sales WHERE event_time <= arrived + INTERVAL 5 MINUTE GROUP BY ALL"""

SALES_HOUR_TO_DAY = f"""
WITH {feeds.SALES}
SELECT sale_date, store_id, sum(h.invoice_count)::BIGINT AS invoice_count, sum(revenue) AS revenue,
    count(*)::INT AS active_hours,
    first(hour(hour_start) ORDER BY h.invoice_count DESC, hour_start)::INT AS peak_hour,
    max(h.invoice_count) AS peak_invoices
FROM (SELECT sale_date, hour_start, store_id, {_SALES_AGGREGATES} FROM sales WHERE timely GROUP BY ALL) h
GROUP BY sale_date, store_id"""

TOP_ITEMS_PER_STORE_DAY = f"""
WITH {feeds.SOLD_ITEMS}
SELECT sale_date, store_id, (row_number() OVER (
        PARTITION BY sale_date, store_id ORDER BY quantity DESC, item_code))::INT AS place,
    item_code, quantity
FROM (SELECT sale_date, store_id, item_code, coalesce(sum(item_qty), 0)::BIGINT AS quantity
      FROM sold_items WHERE sale_date IS NOT NULL AND item_code IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5"""

CATEGORY_SALES_ALL_FEEDS = f"""
WITH {feeds.FILE_INVOICES}, {feeds.TOPIC_INVOICES}, chosen AS (
    FROM (FROM topic_invoices UNION ALL BY NAME FROM file_invoices) WHERE InvoiceNumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY InvoiceNumber ORDER BY topic IS NULL,
        ({feeds.TOPIC_ORDER}) DESC, (landed_at, file_name, line_no) DESC) = 1)
SELECT epoch_ms(CASE WHEN CreatedTime BETWEEN 0 AND 4102444799999 THEN CreatedTime END)::DATE
        AS sale_date,
    store_state, category, count(*) AS item_rows, count(DISTINCT InvoiceNumber) AS invoice_count,
    sum(TotalValue) AS revenue
FROM {feeds.line_items_subquery("chosen")}
LEFT JOIN stores ON StoreID = store_id LEFT JOIN products ON ItemCode = item_code
GROUP BY ALL"""
