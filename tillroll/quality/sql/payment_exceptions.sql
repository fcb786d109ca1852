-- Payments of existing orders that are over-refunded, or failed and yet took money.
SELECT order_id, amount_paid_gbp, refund_amount_gbp, order_total_gbp, payment_status
FROM payments
JOIN shop_orders USING (order_id)
WHERE refund_amount_gbp > amount_paid_gbp
    OR (strip_accents(lower(payment_status)) = 'failed' AND amount_paid_gbp > 0)
