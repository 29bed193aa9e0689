-- uses: sheet_cells
WITH gists AS (
    SELECT *,
        translate(regexp_replace(value, '[-_.?/#<> \t\r\n\x{a0}]', '', 'g'),
            'ＡＤＥＩＬＮＯＰＱＵａｄｅｉｌｎｏｐｑｕadeilnopqu', repeat('ADEILNOPQU', 3)) AS gist
    FROM sheet_cells
    WHERE data_type = 'VARCHAR' AND value != 'DNP'
)
SELECT table_name, column_name, value, if(gist = 'DNP', 'placeholder', 'missing') AS resembles,
    count(*) AS cells, min(of_row) AS first_row_id
FROM gists
WHERE gist IN ('DNP', '', 'NA', 'NANA', 'NULL', 'NONE', 'NAN', '1IND', '1QNAN')
GROUP BY ALL
