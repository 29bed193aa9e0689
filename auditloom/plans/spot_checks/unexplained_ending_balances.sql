-- uses: clean_trial_balance
SELECT row_id, starting_balance + debit_balance + credit_balance AS calculated_balance, ending_balance
FROM clean_trial_balance
WHERE (abs(calculated_balance - ending_balance) <= 0.005) IS NOT TRUE
