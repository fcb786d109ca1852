-- Earning products with their running share of revenue.
WITH running AS (
    SELECT product_id, sum(line_total_gbp) AS revenue_gbp,
        row_number() OVER best_first AS revenue_position,
        sum(revenue_gbp) OVER best_first AS so_far, sum(revenue_gbp) OVER () AS everything
    FROM ${order_items_enriched}
    GROUP BY product_id
    HAVING revenue_gbp > 0
    WINDOW best_first AS (ORDER BY sum(line_total_gbp) DESC, product_id)
)
SELECT product_id, revenue_gbp, revenue_position,
    round((so_far * 1000000000)::HUGEINT // (everything * 100)::HUGEINT * 0.00001, 4)
        AS cumulative_share_pct,
    CASE
        WHEN (so_far - revenue_gbp) * 100 < everything * 80 THEN 'A'
        WHEN (so_far - revenue_gbp) * 100 < everything * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM running
