-- uses: fixed_payroll_failures
SELECT row_id, rule_id,
    CASE WHEN earlier.rule_no IS NULL THEN 'introduced'
        WHEN later.rule_no IS NOT NULL THEN 'persisting'
        WHEN row_id IN (SELECT row_id FROM apply_payroll_fixes) THEN 'resolved'
        ELSE 'row_deleted' END AS outcome
FROM payroll_failures AS earlier FULL JOIN fixed_payroll_failures AS later USING (row_id, rule_id)
