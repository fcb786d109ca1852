-- Every account with the survivor and the size of the group that shares its email.
SELECT *, lower(trim(email)) AS email_norm,
    count(*) OVER same_email AS accounts,
    first_value(customer_id) OVER (
        same_email ORDER BY is_duplicate_seed NULLS FIRST, signup_date NULLS FIRST, customer_id
    ) AS survivor_id
FROM customers
WINDOW same_email AS (PARTITION BY strip_accents(lower(trim(email))))
