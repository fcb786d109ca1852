-- Each file's data lines by what is wrong with the line itself.
SELECT target_table, file_name, count(*) AS data_lines, count(key_value) AS accepted,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'bad_value') AS bad_value,
    count(*) FILTER (outcome = 'null_key') AS null_key
FROM ${load_csv_export}
JOIN csv_lines USING (line_id, target_table)
GROUP BY ALL
