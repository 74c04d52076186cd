"""DuckDB reference queries for the expected results of the ``versions`` plans."""

from tillstream.plans import feeds_sql as feeds

_ARRIVAL_WINDOW = "PARTITION BY invoice_number ORDER BY arrived, arrival_id"
_CURRENT_VERSIONS_CTE = f"""{feeds.SALES}, current_versions AS (
    SELECT *, count(*) OVER (PARTITION BY invoice_number) AS deliveries
    FROM sales WHERE invoice_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_number
        ORDER BY created_time DESC NULLS LAST, arrived DESC, arrival_id DESC) = 1)"""

DEDUP_INVOICES = f"""
WITH {feeds.SALES}
SELECT arrival_id, invoice_number, created_time, store_id, total_amount FROM sales
QUALIFY invoice_number IS NULL OR row_number() OVER ({_ARRIVAL_WINDOW}) = 1"""

DEDUP_WITHIN_HORIZON = f"""
WITH {feeds.SALES}
SELECT arrival_id, arrived AS arrived_at, invoice_number, total_amount FROM sales
QUALIFY invoice_number IS NULL
    OR coalesce(arrived > lag(arrived) OVER ({_ARRIVAL_WINDOW}) + INTERVAL 1 HOUR, true)"""

INVOICE_UPSERT = f"""
WITH {_CURRENT_VERSIONS_CTE}
SELECT invoice_number, arrival_id, created_time, store_id, customer_card_no, total_amount,
    deliveries
FROM current_versions"""

CORRECTED_DAILY_SALES = f"""
WITH {_CURRENT_VERSIONS_CTE}
SELECT sale_date, store_id, count(*) AS invoice_count, sum(total_amount) AS revenue,
    sum(cgst) AS cgst, sum(sgst) AS sgst, sum(cess) AS cess
FROM current_versions GROUP BY ALL"""
