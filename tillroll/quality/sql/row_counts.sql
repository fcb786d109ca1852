-- The size of each shop table.
SELECT * FROM (
    VALUES
        ('categories', (SELECT count(*) FROM categories)),
        ('marketing_channels', (SELECT count(*) FROM marketing_channels)),
        ('customers', (SELECT count(*) FROM customers)),
        ('products', (SELECT count(*) FROM products)),
        ('shop_orders', (SELECT count(*) FROM shop_orders)),
        ('order_items', (SELECT count(*) FROM order_items)),
        ('payments', (SELECT count(*) FROM payments)),
        ('shipments', (SELECT count(*) FROM shipments)),
        ('order_returns', (SELECT count(*) FROM order_returns)),
        ('reviews', (SELECT count(*) FROM reviews))
) AS sizes (table_name, row_count)
