-- Quartiles and segment per customer, with recent buyers scoring higher.
WITH activity AS (
    SELECT customer_id, (DATE '2025-12-31' - max(order_date))::INT AS recency_days,
        count(*) AS frequency, coalesce(sum(net_revenue_gbp), 0) AS monetary_gbp
    FROM ${net_orders}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
),
quartiles AS (
    SELECT *,
        ntile(4) OVER (ORDER BY recency_days DESC, customer_id)::INT AS recency_quartile,
        ntile(4) OVER (ORDER BY frequency, customer_id)::INT AS frequency_quartile,
        ntile(4) OVER (ORDER BY monetary_gbp, customer_id)::INT AS monetary_quartile,
        recency_quartile + frequency_quartile + monetary_quartile AS rfm_score
    FROM activity
)
SELECT quartiles.*, customer_segment FROM quartiles JOIN ${segment_scores} USING (rfm_score)
