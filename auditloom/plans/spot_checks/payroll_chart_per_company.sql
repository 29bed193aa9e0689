-- uses: payroll_failures
SELECT company_description, error, count(*) AS error_count, label
FROM payroll_failures
WHERE rule_no < 10
GROUP BY ALL
