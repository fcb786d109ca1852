-- Sold lines summed up per category name.
SELECT min(category_name) AS category_name, sum(line_total_gbp) AS revenue_gbp,
    sum(quantity)::BIGINT AS units_sold, sum(gross_profit_proxy_gbp) AS gross_profit_proxy_gbp
FROM ${order_items_enriched}
GROUP BY strip_accents(lower(category_name))
