-- uses: ledger_failures
SELECT row_id, company_code, gl_account, rule_id, error
FROM trial_balance LEFT JOIN ledger_failures USING (row_id)
