-- uses: ledger_failure_cases
SELECT error, row_number() OVER (ORDER BY min(place) NULLS LAST, min(rule_id)) - 1 AS sno
FROM ledger_failure_cases LEFT JOIN ledger_failures USING (row_id, rule_id, error)
GROUP BY error
