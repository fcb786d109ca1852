-- Each order's gross and net shared among its lines by the largest remainder.
WITH lines AS (
    SELECT order_id, order_item_id, order_date, customer_id, channel_id, product_id, quantity,
        (order_total_gbp * 100)::HUGEINT AS gross, (net_revenue_gbp * 100)::HUGEINT AS net,
        (greatest(line_total_gbp, 0) * 100)::HUGEINT AS pence
    FROM ${net_orders}
    LEFT JOIN order_items USING (order_id)
),
weighted AS (
    SELECT *, if(max(pence) OVER (PARTITION BY order_id) > 0, pence, 1) AS weight FROM lines
),
cut AS (
    SELECT *, abs(gross) * weight // whole AS gross_pence, abs(gross) * weight % whole AS gross_cut,
        abs(net) * weight // whole AS net_pence, abs(net) * weight % whole AS net_cut
    FROM (SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole FROM weighted)
),
topped_up AS (
    SELECT *,
        row_number() OVER (PARTITION BY order_id ORDER BY gross_cut DESC, order_item_id)
            <= abs(gross) - sum(gross_pence) OVER (PARTITION BY order_id) AS gross_extra,
        row_number() OVER (PARTITION BY order_id ORDER BY net_cut DESC, order_item_id)
            <= abs(net) - sum(net_pence) OVER (PARTITION BY order_id) AS net_extra
    FROM cut
)
SELECT order_id, order_item_id, order_date, customer_id, channel_id, product_id, category_id,
    (sign(gross) * (gross_pence + gross_extra::INT))::DECIMAL(30, 0) * 0.01 AS gross_revenue_gbp,
    (sign(net) * (net_pence + net_extra::INT))::DECIMAL(30, 0) * 0.01 AS net_revenue_gbp,
    net_revenue_gbp - cost_gbp::DECIMAL(20, 2) * quantity AS margin_gbp
FROM topped_up
LEFT JOIN products USING (product_id)
