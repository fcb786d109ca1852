-- The products in the 15 highest revenue ranks.
SELECT product_id, any_value(product_name) AS product_name, sum(line_total_gbp) AS revenue_gbp,
    round(
        (revenue_gbp * 10000000)::HUGEINT
        // nullif(sum(revenue_gbp) OVER () * 100, 0)::HUGEINT * 0.001, 2
    ) AS revenue_share_pct,
    dense_rank() OVER (ORDER BY revenue_gbp DESC NULLS LAST)::INT AS revenue_rank
FROM ${order_items_enriched}
GROUP BY product_id
QUALIFY revenue_rank <= 15
