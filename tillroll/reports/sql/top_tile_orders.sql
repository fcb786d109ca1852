-- The last hundredth of the orders by total, rounded down.
SELECT *, 100 AS percentile_bucket
FROM ${order_summaries}
QUALIFY row_number() OVER (ORDER BY order_total_gbp DESC NULLS LAST, order_id DESC)
    <= count(*) OVER () // 100
