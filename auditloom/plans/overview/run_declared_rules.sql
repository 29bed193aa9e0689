-- uses: sheet_cells
WITH usable AS (
    SELECT rule.*, target.data_type
    FROM declared_rules AS rule
    JOIN sheet_columns AS target
        ON target.table_name = target_table AND target.column_name = target_column
    LEFT JOIN sheet_columns AS condition
        ON condition.table_name = target_table AND condition.column_name = when_column
    WHERE (when_column IS NULL OR condition.data_type = 'VARCHAR') AND CASE
        WHEN kind IN ('at_least', 'at_most') THEN target.data_type IN ('BIGINT', 'DOUBLE')
            AND regexp_full_match(argument, '[+-]?\d+(\.\d+)?')
        WHEN kind IN ('differs', 'one_of', 'shaped') THEN target.data_type = 'VARCHAR'
            AND argument IS NOT NULL
        ELSE kind = 'present' END
), checked AS (
    SELECT rule_id, cell.of_row, CASE kind
        WHEN 'present' THEN cell.value IS NULL
        WHEN 'at_least' THEN cell.value IS NULL OR cell.number < try_cast(argument AS DOUBLE)
        WHEN 'at_most' THEN cell.number > try_cast(argument AS DOUBLE)
        WHEN 'differs' THEN cell.value = argument
        WHEN 'one_of' THEN list_contains(string_split(argument, '|'), cell.value) IS NOT TRUE
        ELSE regexp_replace(cell.value, '[0-9]', '9', 'g') IS DISTINCT FROM argument END AS broken
    FROM usable
    JOIN sheet_cells AS cell ON cell.table_name = target_table AND cell.column_name = target_column
    LEFT JOIN sheet_cells AS other
        ON other.table_name = target_table AND other.column_name = when_column
        AND other.of_row = cell.of_row
    WHERE when_column IS NULL OR other.value = when_value
), counts AS (
    SELECT rule_id, count(of_row) AS checked_rows, count(*) FILTER (broken) AS failed_rows
    FROM usable LEFT JOIN checked USING (rule_id)
    GROUP BY rule_id
)
SELECT rule_id,
    CASE WHEN failed_rows > 0 THEN 'failed' WHEN failed_rows = 0 THEN 'passed' ELSE 'error' END AS status,
    checked_rows, failed_rows
FROM declared_rules LEFT JOIN counts USING (rule_id)
