-- Every field of every well-formed data line, unquoted, and whether it is valid.
WITH split_lines AS (
    SELECT line_id, target_table,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM csv_lines
    WHERE line_no > 1 AND regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
),
raw_fields AS (
    SELECT line_id, target_table, len(raw) AS field_count,
        generate_subscripts(raw, 1) AS place, unnest(raw) AS raw
    FROM split_lines
),
fields AS (
    SELECT *, nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') AS field
    FROM raw_fields
    JOIN ${csv_columns} USING (target_table, field_count, place)
)
SELECT line_id, target_table, place, column_name, field,
    field IS NULL OR CASE kind
        WHEN 'text' THEN width = 0 OR length(field) <= width
        WHEN 'id' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'int' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS INT) IS NOT NULL
        WHEN 'byte' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS TINYINT) IS NOT NULL
        WHEN 'decimal' THEN field SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
            AND length(ltrim(split_part(field, '.', 1), '-0')) <= width - places
            AND length(split_part(field, '.', 2)) <= places
        WHEN 'date' THEN field SIMILAR TO '[1-9]\d{3}-\d\d-\d\d'
            AND try_cast(field AS DATE) IS NOT NULL
        WHEN 'timestamp' THEN field SIMILAR TO '[1-9]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d'
            AND (try_cast(field AS TIMESTAMP)::VARCHAR = field) IS TRUE
    END AS is_valid
FROM fields
