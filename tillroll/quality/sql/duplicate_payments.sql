-- Positive amounts that several payments of one order took without failing.
SELECT order_id, amount_paid_gbp, min(payment_id) AS first_payment_id, count(*) AS charges,
    sum(amount_paid_gbp) - amount_paid_gbp AS repeated_gbp
FROM payments
WHERE order_id IS NOT NULL AND amount_paid_gbp > 0
    AND strip_accents(lower(payment_status)) IS DISTINCT FROM 'failed'
GROUP BY order_id, amount_paid_gbp
HAVING charges > 1
