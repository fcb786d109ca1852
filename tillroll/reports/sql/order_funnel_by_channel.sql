-- The orders of each channel that reach each step.
WITH evidence AS (
    SELECT channel_id,
        order_id IN (
            SELECT order_id
            FROM payments
            WHERE amount_paid_gbp > 0
                AND strip_accents(lower(payment_status)) IS DISTINCT FROM 'failed'
        ) AS is_paid,
        order_id IN (SELECT order_id FROM shipments WHERE shipped_date IS NOT NULL) AS has_left,
        order_id IN (SELECT order_id FROM shipments WHERE delivered_date IS NOT NULL) AS has_come,
        order_id IN (SELECT order_id FROM reviews) AS has_review,
        order_id IN (SELECT order_id FROM order_returns) AS has_return
    FROM shop_orders
),
steps AS (
    SELECT *, is_paid AND has_left AS is_shipped, is_shipped AND has_come AS is_delivered
    FROM evidence
)
SELECT channel_id, channel_name, count(*) AS placed, count(*) FILTER (is_paid) AS paid,
    count(*) FILTER (is_shipped) AS shipped, count(*) FILTER (is_delivered) AS delivered,
    count(*) FILTER (is_delivered AND has_review) AS reviewed,
    count(*) FILTER (is_delivered AND has_return) AS returned,
    round(delivered * 100000 // placed * 0.00001, 4) AS delivery_rate
FROM steps
LEFT JOIN marketing_channels USING (channel_id)
GROUP BY channel_id, channel_name
