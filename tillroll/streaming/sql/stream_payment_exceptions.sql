-- Each payment of an existing order with each alert that holds.
SELECT payment_id, alert, order_id, amount_paid_gbp, refund_amount_gbp, order_total_gbp
FROM (
    SELECT *, strip_accents(lower(payment_status)) AS outcome, unnest([
        if(refund_amount_gbp > amount_paid_gbp, 'refund_exceeds_paid', NULL),
        if(outcome = 'failed' AND amount_paid_gbp > 0, 'failed_but_charged', NULL),
        if(
            outcome = 'paid' AND strip_accents(lower(order_status)) = 'cancelled',
            'cancelled_but_paid', NULL
        )
    ]) AS alert
    FROM payments
    JOIN shop_orders USING (order_id)
)
WHERE alert IS NOT NULL
