-- uses: clean_payroll
WITH cells AS (
    SELECT row_id, target_column, old_value
    FROM clean_payroll UNPIVOT INCLUDE NULLS (
        old_value FOR target_column IN (emirates_id, phone_number, email_address, bank_bankname, iban)
    )
    WHERE row_id NOT IN (SELECT row_id FROM payroll_fixes WHERE fix_kind = 'delete')
), latest AS (
    FROM payroll_fixes
    WHERE fix_kind = 'set'
    QUALIFY row_number() OVER (PARTITION BY row_id, target_column ORDER BY fixed_at DESC, fix_id DESC) = 1
), fixed AS (
    SELECT row_id, target_column, fix_id,
        CASE WHEN fix_id IS NULL THEN old_value
            WHEN new_value NOT IN (FROM missing_tokens) THEN new_value END AS value
    FROM cells LEFT JOIN latest USING (row_id, target_column)
)
SELECT row_id,
    max(value) FILTER (target_column = 'emirates_id') AS emirates_id,
    max(value) FILTER (target_column = 'phone_number') AS phone_number,
    max(value) FILTER (target_column = 'email_address') AS email_address,
    max(value) FILTER (target_column = 'bank_bankname') AS bank_bankname,
    max(value) FILTER (target_column = 'iban') AS iban,
    count(fix_id) AS cells_set
FROM fixed
GROUP BY row_id
