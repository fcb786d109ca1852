-- Six figures in which every order counts once.
SELECT sum(order_total_gbp) AS gross_revenue_gbp, sum(net_revenue_gbp) AS net_revenue_gbp,
    count(*) AS orders, count(DISTINCT customer_id) AS active_customers,
    round((gross_revenue_gbp * 1000)::HUGEINT // count(order_total_gbp) * 0.001, 2)
        AS avg_order_value_gbp,
    round(
        count(DISTINCT customer_id) FILTER (own_orders > 1) * 10000
        // nullif(active_customers, 0) * 0.01, 1
    ) AS repeat_customer_pct
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS own_orders FROM ${net_orders})
