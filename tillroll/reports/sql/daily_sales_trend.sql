-- Daily sales with their trailing figures.
WITH days AS (
    SELECT calendar_date, count(order_id) AS orders,
        coalesce(sum(order_total_gbp), 0) AS gross_revenue_gbp
    FROM ${order_calendar}
    LEFT JOIN shop_orders ON order_date = calendar_date
    GROUP BY calendar_date
)
SELECT *,
    sum(gross_revenue_gbp) OVER (ORDER BY calendar_date ROWS 6 PRECEDING) AS gross_7d_gbp,
    (
        SELECT count(DISTINCT customer_id)
        FROM shop_orders
        WHERE order_date BETWEEN calendar_date - 27 AND calendar_date
    ) AS active_customers_28d,
    lag(gross_revenue_gbp, 364) OVER (ORDER BY calendar_date) AS gross_last_year_gbp
FROM days
