-- The cleaned order rows summed up per channel name.
SELECT min(channel_name) AS channel_name,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id_clean) AS customers,
    sum(order_total_gbp) AS gross_revenue_gbp, sum(net_revenue_gbp) AS net_revenue_gbp,
    round((gross_revenue_gbp * 1000)::HUGEINT // count(order_total_gbp) * 0.001, 2)
        AS avg_order_value_gbp
FROM ${orders_clean}
JOIN marketing_channels USING (channel_id)
GROUP BY strip_accents(lower(channel_name))
