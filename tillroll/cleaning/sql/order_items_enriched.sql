-- Lines whose product and category exist, with revenue less cost.
SELECT order_items.*, product_name, brand, cost_gbp, category_name_clean AS category_name,
    line_total_gbp - cost_gbp::DECIMAL(24, 2) * quantity AS gross_profit_proxy_gbp
FROM order_items
JOIN products USING (product_id)
JOIN ${categories_clean} USING (category_id)
