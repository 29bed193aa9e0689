-- Every cell of the five sheets as text: as it is stored, and as a value that is null if missing.
-- uses: missing_tokens, sheet_columns
WITH sheets AS (
    SELECT 'sport_events' AS table_name, * FROM sport_events
    UNION ALL BY NAME SELECT 'payroll' AS table_name, * FROM payroll
    UNION ALL BY NAME SELECT 'players' AS table_name, * FROM players
    UNION ALL BY NAME SELECT 'trial_balance' AS table_name, * FROM trial_balance
    UNION ALL BY NAME SELECT 'vendor_payments' AS table_name, * FROM vendor_payments
), cells AS (
    FROM (SELECT row_id AS of_row, loaded_at AS arrived, COLUMNS(*)::VARCHAR FROM sheets)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (table_name, of_row, arrived))))
)
SELECT *, CASE WHEN stored NOT IN (FROM missing_tokens) THEN stored END AS value,
    CASE WHEN data_type IN ('BIGINT', 'DOUBLE') AND stored NOT LIKE '%nan' THEN stored::DOUBLE END
        AS number
FROM cells JOIN sheet_columns USING (table_name, column_name)
