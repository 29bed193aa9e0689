-- uses: payroll_failures
SELECT rule_id, error, label, count(DISTINCT if(rule_no = 10, empl_id, row_id)) AS error_count
FROM payroll_failures
GROUP BY ALL
