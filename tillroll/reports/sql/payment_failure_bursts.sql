-- Days with at least twice the usual failure rate and a binomial tail below 0.005.
WITH days AS (
    SELECT payment_date::DATE AS payment_day,
        coalesce(nullif(lower(trim(payment_method)), ''), 'unknown') AS payment_method,
        count(*) AS attempts,
        count(*) FILTER (strip_accents(lower(payment_status)) = 'failed') AS failed
    FROM payments
    GROUP BY 1, 2
),
compared AS (
    SELECT today.*, sum(earlier.attempts) AS baseline_attempts,
        sum(earlier.failed) AS baseline_failed
    FROM days AS today
    JOIN days AS earlier
        ON today.payment_method = earlier.payment_method
        AND today.payment_day - earlier.payment_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT * EXCLUDE p,
    round(failed * 100000 // attempts * 0.00001, 4) AS failure_rate,
    round(((baseline_failed + 1) * 100000 // (baseline_attempts + 2))::BIGINT * 0.00001, 4)
        AS usual_rate
FROM (SELECT *, (baseline_failed + 1) / (baseline_attempts + 2) AS p FROM compared)
WHERE failed * (baseline_attempts + 2) >= 2 * attempts * (baseline_failed + 1)
    AND 0.005 > round(list_sum([
        exp(lgamma(attempts + 1) - lgamma(k + 1) - lgamma(attempts - k + 1)
            + k * ln(p) + (attempts - k) * ln(1 - p))
        FOR k IN generate_series(failed, attempts)
    ]), 14)
