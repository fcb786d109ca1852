-- Dispatched orders for which less was received than their total.
SELECT *, order_total_gbp - received_gbp AS shortfall_gbp
FROM (
    SELECT order_id, customer_id, order_total_gbp,
        (SELECT min(shipped_date) FROM shipments WHERE order_id = o.order_id) AS first_shipped_date,
        (
            SELECT coalesce(sum(amount_paid_gbp), 0)
            FROM payments
            WHERE order_id = o.order_id AND amount_paid_gbp > 0
                AND strip_accents(lower(payment_status)) IS DISTINCT FROM 'failed'
        ) AS received_gbp
    FROM shop_orders AS o
)
WHERE first_shipped_date IS NOT NULL AND received_gbp < order_total_gbp
