-- uses: sheet_cells
WITH totals AS (
    SELECT table_name, column_name, count(of_row) AS row_count,
        count(of_row) - count(value) AS missing_count,
        count(*) FILTER (value = 'DNP') AS placeholder_count
    FROM sheet_columns LEFT JOIN sheet_cells USING (table_name, column_name, is_business)
    WHERE is_business
    GROUP BY ALL
), remaining AS (
    SELECT table_name, column_name, number, if(data_type = 'VARCHAR', value, NULL) AS text,
        if(data_type = 'DOUBLE', NULL, value) AS exact, count(*) AS cells
    FROM sheet_cells
    WHERE value != 'DNP'
    GROUP BY ALL
)
SELECT totals.*, count(cells) AS distinct_count, min(number) AS min_number, max(number) AS max_number,
    max(length(text))::INT AS max_length, first(text ORDER BY cells DESC, text) AS top_value,
    max(cells) FILTER (text IS NOT NULL) AS top_count
FROM totals LEFT JOIN remaining USING (table_name, column_name)
GROUP BY ALL
