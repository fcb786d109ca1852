-- Null and repeated keys among the well-formed CSV lines.
SELECT target_table AS table_name, try_cast(field AS BIGINT) AS key_value, count(*) AS row_count
FROM ${csv_fields}
WHERE place = 1 AND is_valid
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
