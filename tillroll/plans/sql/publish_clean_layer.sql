-- The rows and the control total of each published view.
SELECT 'vw_orders_clean' AS view_name, count(*) AS row_count,
    sum(net_revenue_gbp) AS control_total_gbp
FROM ${orders_clean}
UNION ALL
SELECT 'vw_order_customer_sequence', count(*), sum(net_revenue_gbp) FROM ${order_customer_sequence}
UNION ALL
SELECT 'vw_monthly_kpis', count(*), sum(net_revenue_gbp) FROM ${monthly_kpis}
UNION ALL
SELECT 'vw_order_quality_flags', count(*), sum(order_total_gbp) FROM ${order_quality_flags}
UNION ALL
SELECT 'vw_order_items_enriched', count(*), sum(line_total_gbp) FROM ${order_items_enriched}
UNION ALL
SELECT 'vw_categories_clean', count(*), NULL FROM ${categories_clean}
UNION ALL
SELECT 'vw_customers_dedup', count(*), NULL FROM ${customers_dedup}
