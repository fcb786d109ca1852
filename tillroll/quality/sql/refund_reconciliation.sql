-- Orders whose refunds on payments and on granted returns differ.
WITH booked AS (SELECT order_id, sum(refund_amount_gbp) AS amount FROM payments GROUP BY order_id),
granted AS (
    SELECT order_id, sum(refund_gbp) AS amount
    FROM order_returns
    WHERE strip_accents(lower(return_status)) = 'refunded'
    GROUP BY order_id
),
sides AS (
    SELECT order_id, coalesce(booked.amount, 0) AS payment_refund_gbp,
        coalesce(granted.amount, 0) AS return_refund_gbp
    FROM booked
    FULL JOIN granted USING (order_id)
)
SELECT order_id, order_status, payment_refund_gbp, return_refund_gbp,
    payment_refund_gbp - return_refund_gbp AS difference_gbp,
    CASE 0
        WHEN return_refund_gbp THEN 'refund_without_return'
        WHEN payment_refund_gbp THEN 'return_without_refund'
        ELSE 'amounts_differ'
    END AS finding
FROM sides
LEFT JOIN shop_orders USING (order_id)
WHERE order_id IS NOT NULL AND difference_gbp != 0
