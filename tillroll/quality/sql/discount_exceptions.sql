-- Lines that their discount makes worth less than nothing.
SELECT * EXCLUDE (product_id, line_total_gbp)
FROM order_items
WHERE discount_gbp > unit_price_gbp::DECIMAL(24, 2) * quantity
