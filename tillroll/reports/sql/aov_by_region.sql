-- The mean total per untrimmed region. Means are divided as integers, so they round exactly.
SELECT min(ship_region) AS ship_region,
    round((sum(order_total_gbp) * 1000)::HUGEINT // count(order_total_gbp) * 0.001, 2)
        AS avg_order_value_gbp
FROM shop_orders
GROUP BY strip_accents(lower(ship_region))
