-- The 15 largest orders.
SELECT * FROM ${order_summaries} ORDER BY order_total_gbp DESC NULLS LAST, order_id LIMIT 15
