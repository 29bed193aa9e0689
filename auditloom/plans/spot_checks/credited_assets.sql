-- uses: clean_trial_balance
SELECT row_id, account_name, credit_balance
FROM clean_trial_balance
WHERE account_type = 'Asset' AND credit_balance < 0
