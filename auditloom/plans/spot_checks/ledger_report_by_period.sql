-- uses: audit_trial_balance
SELECT * EXCLUDE (blank, sno) FROM clean_trial_balance JOIN audit_trial_balance USING (row_id)
