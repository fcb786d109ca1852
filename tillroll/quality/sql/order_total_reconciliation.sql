-- Stated order figures that differ from the sums over the order's lines.
WITH sides AS (
    SELECT order_id,
        unnest(['units', 'subtotal', 'discount', 'total']) AS check_name,
        unnest([total_units, subtotal_gbp, discount_gbp, order_total_gbp]) AS stated,
        unnest([units, worth, discounts, coalesce(totals, 0) + coalesce(shipping_fee_gbp, 0)])
            AS computed
    FROM shop_orders
    LEFT JOIN (
        SELECT order_id, sum(quantity)::BIGINT AS units,
            sum(unit_price_gbp::DECIMAL(24, 2) * quantity) AS worth,
            sum(discount_gbp) AS discounts, sum(line_total_gbp) AS totals
        FROM order_items
        GROUP BY order_id
    ) USING (order_id)
)
SELECT order_id, check_name, coalesce(stated, 0) AS stated_value,
    coalesce(computed, 0) AS computed_value, stated_value - computed_value AS difference
FROM sides
WHERE difference != 0
