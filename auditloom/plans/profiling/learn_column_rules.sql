-- uses: sheet_cells
WITH history AS (
    SELECT *, count(value) OVER own AS n,
        row_number() OVER (own ORDER BY number NULLS LAST) AS place,
        count(value) OVER (PARTITION BY table_name, column_name, value) AS uses
    FROM sheet_cells
    WHERE is_business AND arrived < TIMESTAMP '2024-07-01'
    WINDOW own AS (PARTITION BY table_name, column_name)
    QUALIFY n > 0
), rules AS (
    SELECT table_name, column_name, 'required' AS kind
    FROM history GROUP BY ALL HAVING (count(*) - count(value)) * 100 <= count(*)
    UNION ALL BY NAME
    SELECT table_name, column_name, 'range' AS kind,
        min(number) FILTER (place = (n + 999) // 1000) AS lower_bound,
        min(number) FILTER (place = (999 * n + 999) // 1000) AS upper_bound
    FROM history WHERE data_type = 'DOUBLE' GROUP BY ALL
    UNION ALL BY NAME
    SELECT table_name, column_name, 'allowed' AS kind, list(DISTINCT value ORDER BY value) AS allowed_values
    FROM history WHERE data_type = 'VARCHAR' AND uses * 100 >= n
    GROUP BY ALL HAVING count(*) * 100 >= 95 * max(n)
)
SELECT rules.*, count(of_row) FILTER (CASE kind
        WHEN 'required' THEN value IS NULL
        WHEN 'range' THEN number NOT BETWEEN lower_bound AND upper_bound
        ELSE NOT list_contains(allowed_values, value) END) AS later_violations
FROM rules LEFT JOIN (FROM sheet_cells WHERE arrived >= TIMESTAMP '2024-07-01')
    USING (table_name, column_name)
GROUP BY ALL
