-- Each dated payment counted in the four windows that cover it.
SELECT window_start, coalesce(nullif(lower(trim(payment_method)), ''), 'unknown') AS payment_method,
    count(*) AS attempts,
    count(*) FILTER (strip_accents(lower(payment_status)) = 'failed') AS failed,
    round(failed * 100000 // attempts * 0.00001, 4) AS failure_rate
FROM (
    SELECT *,
        time_bucket(INTERVAL 6 HOUR, payment_date) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start
    FROM payments
    WHERE payment_date IS NOT NULL
)
GROUP BY 1, 2
