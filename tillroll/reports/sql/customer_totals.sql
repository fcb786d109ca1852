-- The cleaned order rows summed up per customer id.
SELECT customer_id_clean AS customer_id, max(order_date) AS latest,
    count(DISTINCT order_id) AS orders, sum(net_revenue_gbp) AS net_revenue_gbp
FROM ${orders_clean}
GROUP BY ALL
