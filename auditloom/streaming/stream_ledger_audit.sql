-- uses: audit_trial_balance
SELECT row_id, if(rule_id IS NULL, 'clean', 'quarantine') AS destination, rule_id, error
FROM audit_trial_balance
