-- uses: clean_trial_balance
WITH declared (column_name, expected_type) AS (VALUES
    ('company_code', 'bigint'), ('account_type', 'string'), ('starting_balance', 'bigint'),
    ('debit_balance', 'double'), ('credit_balance', 'double'), ('ending_balance', 'double')
), gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clean_trial_balance)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_cells
)
SELECT column_name, expected_type, replace(lower(type), 'varchar', 'string') AS actual_type,
    missing_cells,
    CASE WHEN type IS NULL THEN 'absent' WHEN actual_type != expected_type THEN 'wrong_type'
        WHEN missing_cells > 0 THEN 'has_missing' ELSE 'passed' END AS status
FROM declared
LEFT JOIN gaps USING (column_name)
LEFT JOIN pragma_table_info('trial_balance') ON name = column_name
