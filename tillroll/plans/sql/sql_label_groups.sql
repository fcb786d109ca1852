-- The labels of five columns, grouped without regard to case and accents.
WITH labels (table_name, column_name, spelling) AS (
    SELECT 'shop_orders', 'order_status', order_status FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'ship_region', ship_region FROM shop_orders
    UNION ALL SELECT 'payments', 'payment_status', payment_status FROM payments
    UNION ALL SELECT 'order_returns', 'return_reason', return_reason FROM order_returns
    UNION ALL SELECT 'marketing_channels', 'channel_name', channel_name FROM marketing_channels
)
SELECT table_name, column_name, min(spelling) AS label, count(DISTINCT spelling) AS spellings,
    count(*) AS row_count
FROM labels
GROUP BY table_name, column_name, strip_accents(lower(spelling))
