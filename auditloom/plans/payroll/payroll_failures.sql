-- Every payroll row and rule that it breaks.
-- uses: totalled_payroll, payroll_rules
SELECT row_id, empl_id, company_description, pay_period, payroll_rules.*
FROM (SELECT *, count(DISTINCT iban) OVER (PARTITION BY empl_id) AS accounts FROM totalled_payroll)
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
WHERE NOT blank
