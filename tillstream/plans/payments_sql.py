"""DuckDB reference queries for the ``payments`` plans."""

from tillstream.plans import feeds_sql as feeds

_JOIN_CONDITION = """s.timely AND s.invoice_number = c.invoice_number
    AND c.event_time BETWEEN s.event_time - INTERVAL 5 MINUTE
                         AND s.event_time + INTERVAL 15 MINUTE"""

JOIN_INVOICES_PAYMENTS = """
SELECT invoice_number, arrival_id, total_amount, payment_id, amount, outcome
FROM invoices JOIN payments USING (invoice_number)"""

JOIN_PAYMENTS_IN_TIME = f"""
WITH {feeds.SALES}, {feeds.CHARGES}
SELECT arrival_id, payment_id, s.invoice_number, store_id, amount,
    (epoch_us(c.event_time) - epoch_us(s.event_time)) / 1e6 AS wait_seconds
FROM sales s JOIN charges c ON {_JOIN_CONDITION} WHERE outcome = 'APPROVED'"""

UNMATCHED_INVOICES_PAYMENTS = f"""
WITH {feeds.SALES}, {feeds.CHARGES},
    s AS (FROM sales WHERE timely AND payment_method = 'CARD'),
    c AS (FROM charges WHERE outcome = 'APPROVED')
SELECT 'invoice' AS side, arrival_id AS row_id, invoice_number, event_time, total_amount AS amount
FROM s WHERE NOT EXISTS (FROM c WHERE {_JOIN_CONDITION})
UNION ALL
SELECT 'payment', payment_id, invoice_number, event_time, amount
FROM c WHERE NOT EXISTS (FROM s WHERE {_JOIN_CONDITION})"""

DECLINE_RATE_HOURLY = f"""
WITH {feeds.SALES}, {feeds.CHARGES}
SELECT hour_start, store_id, count(DISTINCT payment_id) AS attempts,
    count(DISTINCT payment_id) FILTER (outcome = 'DECLINED') AS declined,
    declined / attempts AS decline_rate
FROM sales s JOIN charges c ON {_JOIN_CONDITION} GROUP BY hour_start, store_id"""

PAYMENT_SETTLEMENT = """
WITH billed AS (
    SELECT invoice_number, coalesce(total_amount, 0) AS due FROM invoices
    WHERE invoice_number IS NOT NULL
    QUALIFY payment_method = 'CARD' AND row_number() OVER (PARTITION BY invoice_number
        ORDER BY created_time DESC NULLS LAST, arrived_at DESC, arrival_id DESC) = 1
), charged AS (
    SELECT invoice_number, sum(coalesce(amount, 0)) AS paid, count(*) AS charges
    FROM (SELECT DISTINCT * FROM payments WHERE outcome = 'APPROVED')
    WHERE invoice_number IS NOT NULL GROUP BY ALL)
SELECT invoice_number, due, paid, coalesce(charges, 0) AS charges,
    CASE WHEN due IS NULL THEN 'not_billed' WHEN paid IS NULL THEN 'unpaid'
         WHEN paid - due < -0.01 THEN 'short' WHEN paid - due > 0.01 THEN 'overcharged'
         ELSE 'settled' END AS finding
FROM billed FULL JOIN charged USING (invoice_number)"""
