-- The review lines whose fields are all valid, as typed values.
SELECT line_id, try_cast(fields[1] AS BIGINT) AS review_id,
    try_cast(fields[2] AS BIGINT) AS order_id, try_cast(fields[3] AS BIGINT) AS product_id,
    try_cast(fields[4] AS BIGINT) AS customer_id, try_cast(fields[5] AS INT) AS rating,
    fields[6] AS review_title, fields[7] AS review_text, try_cast(fields[8] AS DATE) AS review_date
FROM (
    SELECT line_id, list(field ORDER BY place) AS fields
    FROM ${csv_fields}
    WHERE target_table = 'reviews'
    GROUP BY line_id
    HAVING bool_and(is_valid)
)
