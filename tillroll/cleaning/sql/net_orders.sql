-- Each order once: 0 if all its payments failed, else its total less the other payments' refunds.
SELECT shop_orders.*,
    if(all_failed, 0, order_total_gbp - coalesce(refunds, 0)) AS net_revenue_gbp
FROM shop_orders
LEFT JOIN (
    SELECT order_id, bool_and(failed) AS all_failed,
        sum(refund_amount_gbp) FILTER (NOT failed) AS refunds
    FROM (
        SELECT *, (strip_accents(lower(payment_status)) = 'failed') IS TRUE AS failed FROM payments
    )
    GROUP BY order_id
) USING (order_id)
