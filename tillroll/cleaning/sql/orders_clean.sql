-- Each payment of an order, once for every payment and shipment that may call for a review.
SELECT order_id, customer_id AS customer_id_clean, order_date, order_status, channel_id,
    trim(ship_city) AS ship_city_clean, trim(ship_region) AS ship_region_clean,
    total_units, subtotal_gbp, discount_gbp, shipping_fee_gbp, order_total_gbp,
    coalesce(shown.payment_status, 'Unknown') AS payment_status,
    coalesce(shown.amount_paid_gbp, 0) AS amount_paid_gbp,
    coalesce(shown.refund_amount_gbp, 0) AS refund_amount_gbp,
    if(
        strip_accents(lower(shown.payment_status)) = 'failed',
        0, order_total_gbp - coalesce(shown.refund_amount_gbp, 0)
    ) AS net_revenue_gbp,
    if(
        checked.refund_amount_gbp > checked.amount_paid_gbp
        OR shipped_date < order_date OR delivered_date < shipped_date, 1, 0
    ) AS needs_review_flag
FROM shop_orders
LEFT JOIN payments AS shown USING (order_id)
LEFT JOIN payments AS checked USING (order_id)
LEFT JOIN shipments USING (order_id)
