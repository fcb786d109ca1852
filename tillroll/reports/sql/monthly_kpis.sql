-- The cleaned order rows summed up per month.
SELECT strftime(order_date, '%Y-%m') AS order_month,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id_clean) AS active_customers,
    sum(order_total_gbp) AS gross_revenue_gbp, sum(net_revenue_gbp) AS net_revenue_gbp,
    round((gross_revenue_gbp * 1000)::HUGEINT // count(order_total_gbp) * 0.001, 2)
        AS avg_order_value_gbp
FROM ${orders_clean}
GROUP BY order_month
