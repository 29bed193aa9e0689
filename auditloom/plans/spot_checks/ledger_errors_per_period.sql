-- uses: audit_trial_balance
SELECT fiscal_period, error, count(*) AS error_count
FROM trial_balance JOIN audit_trial_balance USING (row_id)
WHERE error IS NOT NULL
GROUP BY ALL
