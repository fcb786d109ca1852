-- Every account with all the accounts that it can reach over shared details.
WITH RECURSIVE details AS (
    SELECT customer_id, strip_accents(lower(unnest([
        'email:' || nullif(trim(email), ''),
        'person:' || nullif(trim(first_name), '') || chr(31) || nullif(trim(last_name), '')
            || chr(31) || nullif(trim(city), '')
    ]))) AS detail
    FROM customers
),
reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT reach.customer_id, there.customer_id
    FROM reach
    JOIN details AS here ON here.customer_id = reached
    JOIN details AS there ON there.detail = here.detail
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
