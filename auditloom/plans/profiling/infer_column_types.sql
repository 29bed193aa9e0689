-- uses: sheet_cells
SELECT table_name, column_name,
    count(*) FILTER (value = 'DNP') AS placeholders,
    count(*) FILTER (value != 'DNP') AS value_count,
    count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?\d+')) AS integer_count,
    count(*) FILTER (regexp_full_match(value, '[+-]?\d+(\.\d+)?')) AS number_count,
    count(try_cast(value AS TIMESTAMP)) FILTER (value NOT LIKE '0000%'
        AND regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')) AS date_count,
    CASE value_count WHEN 0 THEN 'string' WHEN integer_count THEN 'bigint' WHEN number_count THEN 'double'
        WHEN date_count THEN 'timestamp' ELSE 'string' END AS inferred_type,
    if(placeholders > 0, 'string', inferred_type) AS strict_type
FROM sheet_columns LEFT JOIN sheet_cells USING (table_name, column_name, data_type)
WHERE data_type = 'VARCHAR' AND table_name IN ('players', 'sport_events', 'payroll')
GROUP BY table_name, column_name
