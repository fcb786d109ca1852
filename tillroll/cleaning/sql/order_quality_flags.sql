-- Each combination of an order, a payment and a shipment, with its four flags.
SELECT order_id, customer_id, order_date, order_status, channel_id, order_total_gbp,
    payment_status, amount_paid_gbp, refund_amount_gbp, shipped_date, delivered_date,
    if(refund_amount_gbp > amount_paid_gbp, 1, 0) AS refund_mismatch_flag,
    if(shipped_date < order_date, 1, 0) AS negative_ship_lag_flag,
    if(delivered_date < shipped_date, 1, 0) AS delivery_sequence_flag,
    if(
        strip_accents(lower(order_status)) = 'cancelled'
        AND strip_accents(lower(payment_status)) = 'paid', 1, 0
    ) AS cancelled_but_paid_flag
FROM shop_orders
LEFT JOIN payments USING (order_id)
LEFT JOIN shipments USING (order_id)
