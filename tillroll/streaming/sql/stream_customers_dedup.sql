-- The survivors once every account has arrived.
SELECT customer_id, email_norm, signup_date, accounts
FROM ${email_groups}
WHERE customer_id = survivor_id
