-- Segments in which the customers who have been away longest get the most recency points.
SELECT customer_segment, count(*) AS customers,
    round((sum(net_revenue_gbp) * 1000)::HUGEINT // count(net_revenue_gbp) * 0.001, 2)
        AS avg_customer_value_gbp,
    sum(net_revenue_gbp) AS total_value_gbp
FROM (
    SELECT net_revenue_gbp,
        5 - ntile(4) OVER (ORDER BY latest NULLS LAST, customer_id NULLS FIRST)
        + ntile(4) OVER (ORDER BY orders, customer_id NULLS FIRST)
        + ntile(4) OVER (ORDER BY net_revenue_gbp NULLS FIRST, customer_id NULLS FIRST) AS rfm_score
    FROM ${customer_totals}
)
JOIN ${segment_scores} USING (rfm_score)
GROUP BY ALL
