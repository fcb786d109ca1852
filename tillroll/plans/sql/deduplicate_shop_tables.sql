-- The first change that applies to each row when duplicate accounts and orders are removed.
WITH merged AS (
    SELECT customer_id, survivor_id
    FROM ${email_groups}
    WHERE email_norm != '' AND customer_id != survivor_id
),
duplicates AS (
    SELECT order_id, min(order_id) OVER (
        PARTITION BY coalesce(survivor_id, customer_id), order_date, order_total_gbp
    ) AS original
    FROM shop_orders
    LEFT JOIN merged USING (customer_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_total_gbp IS NOT NULL
    QUALIFY order_id != original
),
children (table_name, row_id, order_id) AS (
    SELECT 'order_items', order_item_id, order_id FROM order_items
    UNION SELECT 'payments', payment_id, order_id FROM payments
    UNION SELECT 'shipments', shipment_id, order_id FROM shipments
    UNION SELECT 'reviews', review_id, order_id FROM reviews
    UNION SELECT 'order_returns', return_id, order_id FROM order_returns
    UNION SELECT 'order_returns', return_id, order_items.order_id
        FROM order_returns JOIN order_items USING (order_item_id)
),
changes (table_name, row_id, action, target_id) AS (
    SELECT 'customers', customer_id, 'merged', survivor_id FROM merged
    UNION ALL SELECT 'shop_orders', order_id, 'duplicate', original FROM duplicates
    UNION ALL SELECT table_name, row_id, 'parent_removed', NULL
        FROM children JOIN duplicates USING (order_id)
    UNION ALL SELECT 'shop_orders', order_id, 'repointed', survivor_id
        FROM shop_orders JOIN merged USING (customer_id)
    UNION ALL SELECT 'reviews', review_id, 'repointed', survivor_id
        FROM reviews JOIN merged USING (customer_id)
)
SELECT *
FROM changes
QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY action = 'repointed') = 1
