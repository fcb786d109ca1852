-- All numbered order rows summed up, with the share that are not a customer's first.
SELECT count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id_clean) AS active_customers,
    sum(order_total_gbp) AS gross_revenue_gbp, sum(net_revenue_gbp) AS net_revenue_gbp,
    round((gross_revenue_gbp * 1000)::HUGEINT // count(order_total_gbp) * 0.001, 2)
        AS avg_order_value_gbp,
    round(
        count(*) FILTER (customer_order_sequence != 1) * 100000 // nullif(count(*), 0) * 0.00001, 4
    ) AS repeat_order_share
FROM ${order_customer_sequence}
