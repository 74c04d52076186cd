"""DuckDB reference queries for the ``recovery`` plans, whose results match uninterrupted runs."""

from tillstream.plans import feeds_sql as feeds
from tillstream.plans.rewards_sql import (
    MEMBER_ITEMS,
    POINTS_EXPR,
    REWARD_AGGREGATES,
    running_totals,
)

FLATTEN_RESTART = f"""
WITH {feeds.TOPIC_ITEMS}
SELECT partition_id, msg_offset, item_no, InvoiceNumber, StoreID, ItemCode, ItemQty, TotalValue
FROM topic_items"""

_RUN_NUMBER_EXPR = f"1 + {feeds.in_last_week('item_topic', 'appended_at')}::INT"
REWARDS_RESTART = running_totals(_RUN_NUMBER_EXPR, "run")

NOTIFICATIONS_REPLAY = f"""
WITH {feeds.TOPIC_INVOICES}
SELECT partition_id, msg_offset, InvoiceNumber, CustomerCardNo,
    TotalAmount * 0.2 AS EarnedLoyaltyPoints
FROM topic_invoices WHERE InvoiceNumber IS NOT NULL"""

TOPIC_READ_FROM_LATEST = f"""
WITH {feeds.TOPIC_INVOICES}
SELECT partition_id, msg_offset, {feeds.utc("appended_at")} AS appended_at,
    InvoiceNumber, TotalAmount
FROM topic_invoices WHERE {feeds.in_last_week("invoice_topic", "appended_at")}"""

REWARDS_REPARTITION = f"""
WITH {MEMBER_ITEMS}
SELECT CustomerCardNo, {REWARD_AGGREGATES}, (sum({POINTS_EXPR}) FILTER (run = 1))::BIGINT AS moved_rewards
FROM (SELECT *, {_RUN_NUMBER_EXPR} AS run FROM member_items) GROUP BY ALL"""

LANDING_FOLDER_SERVICE = f"""
WITH {feeds.LISTED_FILE_INVOICES},
    items AS (SELECT file_name, sum(len(InvoiceLineItems)) AS n FROM file_invoices GROUP BY ALL),
    files AS (
        SELECT file_name, bool_or({feeds.in_last_week("invoice_files", "landed_at")}) AS is_late
        FROM invoice_files GROUP BY file_name)
SELECT run::INT AS run, file_name, is_late AND run = 2 AS in_folder,
    if(in_folder, 0, coalesce(n, 0))::BIGINT AS item_rows
FROM files LEFT JOIN items USING (file_name), range(1, 4) runs(run) WHERE run > 1 OR NOT is_late"""
