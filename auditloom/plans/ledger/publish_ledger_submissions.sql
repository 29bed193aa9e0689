-- uses: ledger_failures
SELECT company_code, fiscal_period, count(DISTINCT row_id) AS row_count,
    count(DISTINCT row_id) FILTER (rule_id IS NOT NULL) AS failed_rows,
    CASE WHEN company_code IS NULL OR fiscal_period IS NULL OR bool_or(rule_id LIKE 'NN%')
        OR failed_rows * 10 > row_count THEN 'held' ELSE 'published' END AS decision,
    if(decision = 'held', 0, row_count - failed_rows) AS published_rows
FROM clean_trial_balance LEFT JOIN ledger_failures USING (row_id)
WHERE NOT blank
GROUP BY company_code, fiscal_period
