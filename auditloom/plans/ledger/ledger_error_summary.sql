-- uses: audit_trial_balance
SELECT error, count(*) AS error_count, row_number() OVER (ORDER BY count(*) DESC, error) - 1 AS sno
FROM audit_trial_balance
WHERE error IS NOT NULL
GROUP BY error
