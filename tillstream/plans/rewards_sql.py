"""DuckDB reference queries for the ``rewards`` plans."""

from tillstream.plans import feeds_sql as feeds

POINTS_EXPR = "TRY_CAST(trunc(TotalValue * 0.2) AS INT)"
REWARD_AGGREGATES = (
    f"sum(TotalValue) AS TotalPurchase, sum({POINTS_EXPR})::BIGINT AS AggregatedRewards"
)
MEMBER_ITEMS = f"""{feeds.AVRO_RECORDS},
    member_items AS (FROM avro_records WHERE CustomerType = 'PRIME'),
    card_items AS (FROM member_items WHERE CustomerCardNo IS NOT NULL)"""

_OPEN_BALANCES_CTE = f"""{feeds.BALANCE_RECORDS}, open_balances AS (
    SELECT decode(msg_key) AS CustomerCardNo, TotalPurchase, AggregatedRewards,
        {feeds.utc("appended_at")} AS updated_at
    FROM balance_records WHERE msg_key IS NOT NULL AND (msg_value IS NULL OR NOT broken)
    QUALIFY NOT broken AND row_number() OVER (
        PARTITION BY msg_key ORDER BY ({feeds.TOPIC_ORDER}) DESC) = 1)"""


def running_totals(period_expr: str, alias: str) -> str:
    """Build a query for each card's running totals in every period in which it has an item."""
    return f"""
    WITH {MEMBER_ITEMS}
    SELECT {alias}, CustomerCardNo, sum(TotalPurchase) OVER so_far AS TotalPurchase,
        (sum(AggregatedRewards) OVER so_far)::BIGINT AS AggregatedRewards
    FROM (SELECT {period_expr} AS {alias}, CustomerCardNo, {REWARD_AGGREGATES} FROM member_items GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY CustomerCardNo ORDER BY {alias})"""


# Omits the raw JSON value because the same number can be serialized in more than one way.
CARD_TOTALS = f"""
WITH {MEMBER_ITEMS}
SELECT CustomerCardNo AS key, {REWARD_AGGREGATES} FROM member_items GROUP BY ALL"""

INVOICES_TO_REWARDS = f"""
WITH {feeds.TOPIC_ITEMS}
SELECT CustomerCardNo, {REWARD_AGGREGATES} FROM topic_items WHERE CustomerType = 'PRIME' GROUP BY ALL"""

REWARDS_UPDATE_LOG = running_totals(f"{feeds.utc('appended_at')}::DATE", "batch_day")

REWARDS_DEDUPLICATED = f"""
WITH {feeds.TOPIC_INVOICES}, firsts AS (
    FROM topic_invoices WHERE InvoiceNumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY InvoiceNumber ORDER BY {feeds.TOPIC_ORDER}) = 1)
SELECT CustomerCardNo, count(DISTINCT InvoiceNumber) AS invoice_count, {REWARD_AGGREGATES}
FROM {feeds.line_items_subquery("firsts")} WHERE CustomerType = 'PRIME' GROUP BY ALL"""

REWARDS_TABLE_UPSERT = f"WITH {_OPEN_BALANCES_CTE} FROM open_balances"

REWARDS_MERGE_OPENING = f"""
WITH {_OPEN_BALANCES_CTE}, {MEMBER_ITEMS}
SELECT CustomerCardNo,
    coalesce(o.TotalPurchase, 0) + coalesce(n.TotalPurchase, 0) AS TotalPurchase,
    coalesce(o.AggregatedRewards, 0) + coalesce(n.AggregatedRewards, 0) AS AggregatedRewards,
    CASE WHEN n.CustomerCardNo IS NULL THEN 'carried' WHEN o.CustomerCardNo IS NULL THEN 'new'
         ELSE 'updated' END AS origin
FROM open_balances o
FULL JOIN (SELECT CustomerCardNo, {REWARD_AGGREGATES} FROM card_items GROUP BY ALL) n USING (CustomerCardNo)"""

REWARDS_EXPIRY = f"""
WITH {MEMBER_ITEMS}, uses AS (
    SELECT CustomerCardNo, {feeds.utc("appended_at")} AS used_at, {REWARD_AGGREGATES}
    FROM card_items GROUP BY ALL
), marked AS (
    SELECT *, used_at > lag(used_at) OVER (PARTITION BY CustomerCardNo ORDER BY used_at)
        + INTERVAL 168 HOUR AS reopens FROM uses
), balances AS (
    SELECT *, count(*) FILTER (reopens) OVER (PARTITION BY CustomerCardNo ORDER BY used_at) AS nth
    FROM marked)
SELECT CustomerCardNo, min(used_at) AS opened_at, max(used_at) AS last_at,
    coalesce(sum(TotalPurchase), 0) AS TotalPurchase,
    coalesce(sum(AggregatedRewards), 0)::BIGINT AS AggregatedRewards,
    (SELECT max({feeds.utc("appended_at")}) FROM item_topic) > last_at + INTERVAL 168 HOUR AS lapsed
FROM balances GROUP BY CustomerCardNo, nth"""

REWARD_MILESTONES = f"""
WITH {MEMBER_ITEMS}, running AS (
    SELECT *, floor(balance / 1000)::BIGINT AS level
    FROM (SELECT *, (sum(coalesce({POINTS_EXPR}, 0)) OVER (
              PARTITION BY CustomerCardNo ORDER BY {feeds.TOPIC_ORDER}))::BIGINT AS balance
          FROM card_items))
SELECT CustomerCardNo, level, balance, partition_id, msg_offset, InvoiceNumber FROM running
QUALIFY level > greatest(0, max(level) OVER (
    PARTITION BY CustomerCardNo ORDER BY {feeds.TOPIC_ORDER}
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

ANNOUNCED_POINTS_SHORTFALL = f"""
WITH {feeds.TOPIC_ITEMS}, notified AS (
    SELECT CustomerCardNo, coalesce(sum(TotalAmount * 0.2), 0) AS announced,
        coalesce(sum(TotalAmount * 0.2) FILTER (CustomerType IS DISTINCT FROM 'PRIME'), 0)
            AS not_member
    FROM topic_invoices WHERE CustomerCardNo IS NOT NULL GROUP BY ALL
), balances AS (
    SELECT CustomerCardNo, {REWARD_AGGREGATES} FROM topic_items WHERE CustomerType = 'PRIME' GROUP BY ALL)
SELECT CustomerCardNo, announced, coalesce(AggregatedRewards, 0) AS credited, not_member,
    announced - credited AS shortfall
FROM notified LEFT JOIN balances USING (CustomerCardNo)"""
