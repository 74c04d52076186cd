"""DuckDB reference queries for the ``alerts`` plans."""

from tillstream.plans import feeds_sql as feeds

CARD_REUSE_ALERTS = f"""
WITH {feeds.SALES}, uses AS (FROM sales WHERE timely AND customer_card_no != '')
SELECT u.arrival_id, u.customer_card_no, u.store_id, u.event_time,
    count(*) AS partners, max(p.event_time) AS last_partner_time
FROM uses u JOIN uses p ON u.customer_card_no = p.customer_card_no AND u.store_id != p.store_id
    AND p.event_time BETWEEN u.event_time - INTERVAL 10 MINUTE AND u.event_time
GROUP BY ALL"""

SILENT_TILLS = f"""
WITH {feeds.SALES}, times AS (
    SELECT DISTINCT store_id, pos_id, event_time FROM sales
    WHERE timely AND store_id IS NOT NULL AND pos_id IS NOT NULL)
SELECT store_id, pos_id, event_time AS silent_since,
    lead(event_time) OVER (PARTITION BY store_id, pos_id ORDER BY event_time) AS resumed_at
FROM times
QUALIFY coalesce(resumed_at, max(event_time) OVER ()) > event_time + INTERVAL 2 HOUR"""

UNUSUAL_INVOICE_ALERTS = f"""
WITH priced AS (
    SELECT *, ln(total_amount) AS x, {feeds.in_last_week("invoices", "arrived_at")} AS is_new
    FROM invoices WHERE total_amount > 0
), by_store AS (
    SELECT store_id, avg(x) AS mean, stddev_pop(x) AS deviation FROM priced WHERE NOT is_new
    GROUP BY store_id HAVING count(*) >= 30 AND count(DISTINCT total_amount) > 1
), overall AS (
    SELECT avg(x) AS mean, stddev_pop(x) AS deviation FROM priced WHERE NOT is_new
    HAVING count(DISTINCT total_amount) > 1)
SELECT arrival_id, store_id, total_amount,
    coalesce((x - s.mean) / s.deviation, (x - o.mean) / o.deviation) AS score,
    coalesce(abs(score) > 3, false) AS unusual
FROM priced LEFT JOIN by_store s USING (store_id) LEFT JOIN overall o ON true WHERE is_new"""
