-- The cleaned rows numbered per customer. The rows of one order go by their payment columns.
SELECT *, row_number() OVER (
    PARTITION BY customer_id_clean
    ORDER BY order_date NULLS FIRST, order_id,
        payment_status, amount_paid_gbp, refund_amount_gbp, needs_review_flag
) AS customer_order_sequence
FROM ${orders_clean}
