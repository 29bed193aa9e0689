SELECT row_id, gl_account, starting_balance FROM trial_balance WHERE starting_balance IS DISTINCT FROM 0
