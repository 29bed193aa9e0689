-- Payroll with missing values as null, and whether each row is blank.
-- uses: missing_tokens
SELECT *, concat(*COLUMNS(* EXCLUDE (row_id, loaded_at))) = '' AS blank
FROM (
    SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (FROM missing_tokens) THEN COLUMNS(*) END
    FROM payroll
)
