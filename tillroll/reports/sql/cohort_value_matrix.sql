-- Every cohort cell up to the latest month, empty ones included.
WITH dated AS (SELECT * FROM ${cohort_orders} WHERE order_month IS NOT NULL),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        date_diff('month', cohort_month, (SELECT max(order_month) FROM dated)) AS oldest
    FROM dated
    GROUP BY cohort_month
),
cells AS (
    SELECT cohort_month, months_since_first_purchase, cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        round(active_customers * 100000 // cohort_size * 0.00001, 4) AS retention_rate,
        coalesce(sum(order_total_gbp), 0) AS gross_revenue_gbp
    FROM (
        SELECT *, unnest(generate_series(0, oldest))::INT AS months_since_first_purchase
        FROM cohorts
    )
    LEFT JOIN dated USING (cohort_month, months_since_first_purchase)
    GROUP BY 1, 2, 3
)
SELECT *, round(
    (sum(gross_revenue_gbp) OVER so_far * 1000)::HUGEINT // cohort_size * 0.001, 2
) AS cumulative_value_gbp
FROM cells
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY months_since_first_purchase)
