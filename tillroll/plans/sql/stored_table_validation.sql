-- A verdict on each primary key and each declared text length.
WITH stored AS (
    SELECT 'categories' AS target_table, COLUMNS(*)::TEXT FROM categories
    UNION ALL BY NAME SELECT 'marketing_channels' AS target_table, COLUMNS(*)::TEXT
        FROM marketing_channels
    UNION ALL BY NAME SELECT 'customers' AS target_table, COLUMNS(*)::TEXT FROM customers
    UNION ALL BY NAME SELECT 'products' AS target_table, COLUMNS(*)::TEXT FROM products
    UNION ALL BY NAME SELECT 'shop_orders' AS target_table, COLUMNS(*)::TEXT FROM shop_orders
    UNION ALL BY NAME SELECT 'order_items' AS target_table, COLUMNS(*)::TEXT FROM order_items
    UNION ALL BY NAME SELECT 'payments' AS target_table, COLUMNS(*)::TEXT FROM payments
    UNION ALL BY NAME SELECT 'shipments' AS target_table, COLUMNS(*)::TEXT FROM shipments
    UNION ALL BY NAME SELECT 'order_returns' AS target_table, COLUMNS(*)::TEXT FROM order_returns
    UNION ALL BY NAME SELECT 'reviews' AS target_table, COLUMNS(*)::TEXT FROM reviews
),
cells AS (
    SELECT *, count(*) OVER (PARTITION BY target_table, column_name, cell) AS copies
    FROM stored UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE target_table)))
)
SELECT target_table AS table_name, column_name,
    if(place = 1, 'primary_key', 'max_length') AS check_name,
    count(copies) AS row_count,
    count(copies) FILTER (if(place = 1, cell IS NULL OR copies > 1, length(cell) > width))
        AS violating_rows,
    width AS declared_length,
    max(length(cell)) FILTER (place > 1) AS longest_length,
    violating_rows = 0 AS passed
FROM ${csv_columns}
LEFT JOIN cells USING (target_table, column_name)
WHERE place = 1 OR (kind = 'text' AND width > 0)
GROUP BY target_table, column_name, place, width
