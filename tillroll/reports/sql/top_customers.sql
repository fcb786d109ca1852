-- The 20 surviving accounts with the highest net revenue.
SELECT customer_id, first_name || ' ' || last_name AS customer_name, orders, net_revenue_gbp
FROM ${customer_totals}
JOIN ${customers_dedup} USING (customer_id)
ORDER BY net_revenue_gbp DESC NULLS LAST, customer_id
LIMIT 20
