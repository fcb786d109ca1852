-- Returns per sold line for each category name.
SELECT min(category_name) AS category_name, sum(times_returned)::BIGINT AS returns_count,
    count(*) AS sold_order_items,
    round(returns_count * 100000 // sold_order_items * 0.00001, 4) AS return_rate
FROM (
    SELECT category_name, (
        SELECT count(*) FROM order_returns WHERE order_item_id = line.order_item_id
    ) AS times_returned
    FROM ${order_items_enriched} AS line
)
GROUP BY strip_accents(lower(category_name))
