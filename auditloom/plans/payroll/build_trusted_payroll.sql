-- uses: fixed_payroll_failures, repair_payroll_dates
WITH versions AS (
    SELECT row_id, empl_id, pay_period, fixed.iban,
        CASE WHEN empl_id IS NOT NULL AND pay_period IS NOT NULL THEN nullif(
            first(row_id) OVER (PARTITION BY empl_id, pay_period ORDER BY loaded_at DESC, row_id DESC), row_id
        ) END AS superseded_by
    FROM apply_payroll_fixes AS fixed JOIN clean_payroll USING (row_id)
), repaired AS (
    SELECT row_id,
        6 + list_position(['date_of_birith', 'joining_date', 'national_expiry_date'], column_name) AS rule_no
    FROM repair_payroll_dates
    WHERE repaired_date IS NOT NULL
), held AS (
    SELECT row_id FROM fixed_payroll_failures ANTI JOIN repaired USING (row_id, rule_no) WHERE rule_no < 10
    UNION
    SELECT row_id FROM versions WHERE superseded_by IS NULL
    QUALIFY empl_id IS NULL OR pay_period IS NULL OR count(DISTINCT iban) OVER (PARTITION BY empl_id) > 1
), outcomes AS (
    SELECT row_id,
        CASE WHEN row_id NOT IN (SELECT row_id FROM versions) THEN 'deleted'
            WHEN superseded_by IS NOT NULL THEN 'superseded'
            WHEN row_id IN (FROM held) THEN 'held'
            ELSE 'published' END AS outcome,
        superseded_by
    FROM payroll LEFT JOIN versions USING (row_id)
)
SELECT *, outcome = 'published' AND row_id IN (SELECT row_id FROM payroll_failures) AS rescued
FROM outcomes
