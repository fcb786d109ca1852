-- Orders at or above the value that lies 99% of the way through the sorted totals.
WITH totals AS (
    SELECT list(order_total_gbp ORDER BY order_total_gbp) AS sorted,
        (count(*) - 1) * 99 // 100 + 1 AS below, (count(*) - 1) * 99 % 100 AS hundredths
    FROM shop_orders
    WHERE order_total_gbp IS NOT NULL
)
SELECT *
FROM ${order_summaries}
WHERE order_total_gbp * 100 >= (
    SELECT sorted[below] * (100 - hundredths) + coalesce(sorted[below + 1], 0) * hundredths
    FROM totals
)
