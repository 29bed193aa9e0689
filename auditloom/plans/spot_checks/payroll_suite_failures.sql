-- uses: payroll_failures
SELECT 'payroll' AS suite, row_id, empl_id, rule_no, rule_id, error FROM payroll_failures WHERE rule_no < 10
UNION
SELECT 'employees', NULL, empl_id, 1, rule_id, error FROM payroll_failures WHERE rule_no = 10
