-- Invalid fields per table and column.
SELECT target_table AS table_name, column_name, count(*) AS row_count
FROM ${csv_fields}
WHERE NOT is_valid
GROUP BY ALL
