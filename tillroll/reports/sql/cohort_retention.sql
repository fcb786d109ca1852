-- Distinct customers in each occurring cohort cell.
SELECT cohort_month::VARCHAR AS cohort_month, months_since_first_purchase,
    count(DISTINCT customer_id) AS active_customers
FROM ${cohort_orders}
GROUP BY ALL
