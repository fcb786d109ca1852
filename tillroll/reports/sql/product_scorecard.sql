-- Sales, returns and ratings for every product.
WITH sales AS (
    SELECT product_id, category_id, count(order_item_id) AS sold_order_items,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        coalesce(sum(line_total_gbp), 0) AS revenue_gbp,
        coalesce(sum(line_total_gbp - cost_gbp::DECIMAL(24, 2) * quantity), 0)
            AS gross_profit_proxy_gbp
    FROM products
    LEFT JOIN order_items USING (product_id)
    GROUP BY ALL
),
returned AS (
    SELECT product_id, count(*) AS times
    FROM order_returns
    JOIN order_items USING (order_item_id)
    GROUP BY product_id
),
rated AS (
    SELECT product_id, count(*) AS posted,
        sum(rating) FILTER (rating BETWEEN 1 AND 5) AS stars,
        count(*) FILTER (rating BETWEEN 1 AND 5) AS ratings
    FROM reviews
    GROUP BY product_id
)
SELECT sales.*, coalesce(times, 0) AS returns_count,
    round(returns_count * 100000 // nullif(sold_order_items, 0) * 0.00001, 4) AS return_rate,
    coalesce(posted, 0) AS reviews, round(stars * 1000 // ratings * 0.001, 2) AS avg_rating,
    dense_rank() OVER (PARTITION BY category_id ORDER BY revenue_gbp DESC)::INT AS category_rank
FROM sales
LEFT JOIN returned USING (product_id)
LEFT JOIN rated USING (product_id)
