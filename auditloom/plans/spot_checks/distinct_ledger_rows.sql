-- uses: clean_trial_balance
SELECT * EXCLUDE (row_id, loaded_at, blank), min(row_id) AS row_id, count(*) AS copies
FROM clean_trial_balance
GROUP BY ALL
