"""DuckDB reference queries for the ``notifications`` plans."""

from tillstream.plans import feeds_sql as feeds

# Excludes the raw JSON value because the same number can be serialized in more than one way.
NOTIFICATION_FIELDS = f"""
WITH {feeds.TOPIC_INVOICES}
SELECT InvoiceNumber AS key, CustomerCardNo, TotalAmount, TotalAmount * 0.2 AS EarnedLoyaltyPoints
FROM topic_invoices"""

NOTIFY_AND_FLATTEN = f"""
WITH {feeds.TOPIC_ITEMS}
SELECT 'notifications' AS sink, InvoiceNumber AS key, InvoiceNumber, CustomerCardNo, TotalAmount,
    TotalAmount * 0.2 AS EarnedLoyaltyPoints
FROM topic_invoices
UNION ALL BY NAME
SELECT 'items' AS sink, InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod,
    DeliveryType, City, State, PinCode, ItemCode, ItemDescription, ItemPrice, ItemQty, TotalValue
FROM topic_items"""
