-- Orders of known customers with their month, their customer's first month and the months between.
SELECT customer_id, order_total_gbp, date_trunc('month', order_date)::DATE AS order_month,
    date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
    date_diff('month', cohort_month, order_month)::INT AS months_since_first_purchase
FROM shop_orders
WHERE customer_id IS NOT NULL
