-- Pairs of a review and a parcel of its order, by dispatch lag.
SELECT CASE
        WHEN dispatch_days <= 1 THEN '0-1 days'
        WHEN dispatch_days <= 3 THEN '2-3 days'
        WHEN dispatch_days <= 7 THEN '4-7 days'
        ELSE '8+ days'
    END AS ship_lag_bucket,
    count(*) AS reviews, round(sum(rating) * 1000 // count(rating) * 0.001, 2) AS avg_rating
FROM ${parcel_times}
JOIN reviews USING (order_id)
GROUP BY ALL
