-- Return reasons, ignoring case and accents, ranked by frequency.
SELECT min(return_reason) AS return_reason, count(*) AS returns_count,
    sum(refund_gbp) AS refund_value_gbp,
    dense_rank() OVER (ORDER BY returns_count DESC)::INT AS return_reason_rank
FROM order_returns
GROUP BY strip_accents(lower(return_reason))
