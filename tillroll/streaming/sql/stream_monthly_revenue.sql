-- The current orders per month.
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS orders,
    count(*) FILTER (strip_accents(lower(order_status)) = 'cancelled') AS cancelled_orders,
    sum(order_total_gbp) AS gross_revenue_gbp
FROM ${upsert_orders}
GROUP BY ALL
