-- uses: payroll_failures
SELECT row_id, rule_id, p.empl_id, calculated_gross_salary, error
FROM totalled_payroll AS p LEFT JOIN payroll_failures USING (row_id)
