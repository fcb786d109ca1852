-- The surviving account of each email.
SELECT * EXCLUDE (accounts, survivor_id), 1 AS rn
FROM ${email_groups}
WHERE customer_id = survivor_id
