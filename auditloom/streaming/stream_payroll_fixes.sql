-- uses: fixed_payroll_failures
SELECT company_description, rule_id, count(*) FILTER (NOT fixed) AS failed_before,
    count(*) FILTER (fixed) AS failed_after
FROM (
    SELECT company_description, rule_no, rule_id, false AS fixed FROM payroll_failures
    UNION ALL
    SELECT company_description, rule_no, rule_id, true FROM fixed_payroll_failures
)
WHERE rule_no BETWEEN 2 AND 6
GROUP BY ALL
