-- uses: payroll_failures
SELECT row_id,
    CASE WHEN blank THEN 'dropped' WHEN rules IS NULL THEN 'clean' ELSE 'quarantine' END AS destination,
    coalesce(rules, []) AS failed_rules
FROM clean_payroll LEFT JOIN (
    SELECT row_id, list(rule_id ORDER BY rule_no) AS rules FROM payroll_failures GROUP BY row_id
) USING (row_id)
