-- uses: ledger_failures
SELECT row_number() OVER (ORDER BY row_id NULLS LAST, place) - 1 AS sno, row_id, rule_id, error
FROM (
    FROM ledger_failures
    UNION
    SELECT NULL, 2, 'FI2', 'Company code cannot be NULL' FROM trial_balance WHERE company_code IS NULL
    UNION
    SELECT NULL, 4, 'FI4', 'Starting balance cannot be null' FROM trial_balance
    WHERE starting_balance IS NULL
)
