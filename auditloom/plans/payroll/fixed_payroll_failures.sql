-- The payroll failures once all fixes are applied. Fixes reach the contact fields only.
-- uses: totalled_payroll, apply_payroll_fixes, payroll_failures
WITH fixed AS (
    SELECT *, concat(*COLUMNS(* EXCLUDE (row_id, loaded_at, cells_set))) = '' AS is_blank
    FROM (
        SELECT * FROM apply_payroll_fixes JOIN (
            SELECT * EXCLUDE (emirates_id, phone_number, email_address, bank_bankname, iban, blank)
            FROM totalled_payroll
        ) USING (row_id)
    )
)
SELECT row_id, company_description, rule_no, rule_id
FROM (SELECT *, count(DISTINCT iban) OVER (PARTITION BY empl_id) AS accounts FROM fixed)
JOIN payroll_rules ON [
    (calculated_gross_salary = gross_salary) IS NOT TRUE,
    emirates_id IS NULL,
    phone_number IS NULL,
    email_address IS NULL,
    bank_bankname IS NULL,
    iban IS NULL,
    regexp_full_match(date_of_birith, '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}\n?') IS NOT TRUE,
    regexp_full_match(joining_date, '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}\n?') IS NOT TRUE,
    regexp_full_match(national_expiry_date, '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}\n?') IS NOT TRUE,
    empl_id IS NOT NULL AND accounts > 1
][rule_no]
WHERE NOT is_blank
