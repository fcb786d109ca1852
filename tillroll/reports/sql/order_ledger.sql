-- Each order with sums over its own child rows.
SELECT order_id, customer_id, order_date, order_total_gbp,
    (SELECT count(*) FROM order_items WHERE order_id = o.order_id) AS line_count,
    (SELECT count(*) FROM payments WHERE order_id = o.order_id) AS payment_count,
    (SELECT count(*) FROM shipments WHERE order_id = o.order_id) AS shipment_count,
    (SELECT count(*) FROM order_returns WHERE order_id = o.order_id) AS return_count,
    coalesce((SELECT sum(amount_paid_gbp) FROM payments WHERE order_id = o.order_id), 0)
        AS paid_gbp,
    coalesce((SELECT sum(refund_amount_gbp) FROM payments WHERE order_id = o.order_id), 0)
        AS refunded_gbp,
    net_revenue_gbp,
    (SELECT min(shipped_date) FROM shipments WHERE order_id = o.order_id) AS first_shipped_date,
    (SELECT max(delivered_date) FROM shipments WHERE order_id = o.order_id) AS last_delivered_date,
    needs_review_flag
FROM ${net_orders} AS o
JOIN (
    SELECT order_id, max(needs_review_flag) AS needs_review_flag FROM ${orders_clean} GROUP BY ALL
) USING (order_id)
