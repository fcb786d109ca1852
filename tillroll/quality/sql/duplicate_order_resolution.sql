-- Each copy of an order next to the original, with both baskets as sorted lists.
WITH orders AS (
    SELECT order_id, order_total_gbp,
        min(order_id) OVER (PARTITION BY customer_id, order_date, order_total_gbp) AS original_id,
        coalesce(basket, []) AS basket, coalesce(kept, 0) > 0 AS charged
    FROM shop_orders
    LEFT JOIN (
        SELECT order_id, list_sort(list(concat(product_id, 'x', quantity))) AS basket
        FROM order_items
        GROUP BY order_id
    ) USING (order_id)
    LEFT JOIN (
        SELECT order_id, sum(coalesce(amount_paid_gbp, 0) - coalesce(refund_amount_gbp, 0)) AS kept
        FROM payments
        GROUP BY order_id
    ) USING (order_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_total_gbp IS NOT NULL
)
SELECT later.order_id, original.order_id AS original_order_id, later.order_total_gbp,
    later.basket = original.basket AS same_lines, later.charged AND original.charged AS both_charged
FROM orders AS later
JOIN orders AS original ON later.original_id = original.order_id
WHERE later.order_id != original.order_id
