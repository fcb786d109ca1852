-- Runs of equal status: along a run, the place in the order and the place in the status both rise.
WITH versions AS (
    SELECT DISTINCT ON (order_id, updated_at) order_id, updated_at, order_status,
        strip_accents(lower(order_status)) AS folded
    FROM order_updates
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY update_id DESC
),
runs AS (
    SELECT order_id, first(order_status ORDER BY updated_at) AS order_status,
        min(updated_at) AS valid_from, count(*) AS versions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at)
            - row_number() OVER (PARTITION BY order_id, folded ORDER BY updated_at) AS others_before
        FROM versions
    )
    GROUP BY order_id, folded, others_before
)
SELECT order_id, row_number() OVER in_time::INT AS period_no, order_status, valid_from,
    lead(valid_from) OVER in_time AS valid_to, versions
FROM runs
WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from)
