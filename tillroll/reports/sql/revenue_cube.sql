-- Sales for every subset of month, channel and region.
SELECT grouping(order_month, channel_id, ship_region)::INT AS total_level,
    order_month, channel_id, ship_region,
    count(*) AS orders, count(DISTINCT customer_id) AS customers,
    sum(order_total_gbp) AS gross_revenue_gbp,
    round((gross_revenue_gbp * 1000)::HUGEINT // count(order_total_gbp) * 0.001, 2)
        AS avg_order_value_gbp
FROM (
    SELECT customer_id, channel_id, order_total_gbp, strftime(order_date, '%Y-%m') AS order_month,
        min(trim(ship_region)) OVER (PARTITION BY strip_accents(lower(trim(ship_region))))
            AS ship_region
    FROM shop_orders
)
GROUP BY CUBE (order_month, channel_id, ship_region)
HAVING count(*) > 0
