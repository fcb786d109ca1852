-- Emails with more than one account, under their least normalised spelling.
SELECT min(email_norm) AS email_norm, accounts AS duplicate_count
FROM ${email_groups}
WHERE accounts > 1
GROUP BY survivor_id, accounts
