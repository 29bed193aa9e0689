-- uses: sheet_cells
SELECT table_name, column_name, if(data_type = 'DOUBLE', 'NaN', stored) AS token, count(*) AS cells
FROM sheet_cells
WHERE stored IS NOT NULL AND value IS NULL
GROUP BY ALL
