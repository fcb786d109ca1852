-- Each month's customers compared with those of the month before.
WITH active AS (
    SELECT DISTINCT customer_id, order_month AS first_day, order_month = cohort_month AS is_new
    FROM ${cohort_orders}
    WHERE order_month IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE
        AS first_day
    FROM active
),
states AS (
    SELECT first_day, is_new, was_active
    FROM active
    FULL JOIN (
        SELECT customer_id, (first_day + INTERVAL 1 MONTH)::DATE AS first_day, true AS was_active
        FROM active
    ) USING (customer_id, first_day)
)
SELECT strftime(first_day, '%Y-%m') AS order_month, count(is_new) AS active_customers,
    count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (NOT is_new AND was_active) AS retained_customers,
    count(*) FILTER (NOT is_new AND was_active IS NULL) AS reactivated_customers,
    count(*) FILTER (is_new IS NULL AND was_active) AS lapsed_customers
FROM months
LEFT JOIN states USING (first_day)
GROUP BY first_day
