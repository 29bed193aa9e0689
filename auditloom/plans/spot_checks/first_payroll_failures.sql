-- uses: payroll_failures
SELECT row_id, rule_no, rule_id, error, count(*) OVER (PARTITION BY row_id) AS failure_count
FROM payroll_failures
WHERE rule_no < 10
QUALIFY rule_no = min(rule_no) OVER (PARTITION BY row_id)
