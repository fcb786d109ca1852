-- Foreign key values that no parent row has.
WITH links (table_name, column_name, parent, key_value) AS (
    SELECT 'customers', 'acquisition_channel_id', 'channel', acquisition_channel_id FROM customers
    UNION ALL SELECT 'products', 'category_id', 'category', category_id FROM products
    UNION ALL SELECT 'shop_orders', 'customer_id', 'customer', customer_id FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'channel_id', 'channel', channel_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', 'order', order_id FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', 'product', product_id FROM order_items
    UNION ALL SELECT 'payments', 'order_id', 'order', order_id FROM payments
    UNION ALL SELECT 'shipments', 'order_id', 'order', order_id FROM shipments
    UNION ALL SELECT 'order_returns', 'order_id', 'order', order_id FROM order_returns
    UNION ALL SELECT 'order_returns', 'order_item_id', 'item', order_item_id FROM order_returns
    UNION ALL SELECT 'reviews', 'order_id', 'order', order_id FROM reviews
    UNION ALL SELECT 'reviews', 'product_id', 'product', product_id FROM reviews
    UNION ALL SELECT 'reviews', 'customer_id', 'customer', customer_id FROM reviews
),
parents (parent, key_value) AS (
    SELECT 'channel', channel_id FROM marketing_channels
    UNION ALL SELECT 'category', category_id FROM categories
    UNION ALL SELECT 'customer', customer_id FROM customers
    UNION ALL SELECT 'product', product_id FROM products
    UNION ALL SELECT 'order', order_id FROM shop_orders
    UNION ALL SELECT 'item', order_item_id FROM order_items
)
SELECT table_name, column_name, key_value, count(*) AS row_count
FROM links
ANTI JOIN parents USING (parent, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
