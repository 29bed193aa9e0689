-- Every unit of every audit, with the number of errors in its report.
-- uses: event_failures, payroll_failures, player_failures, player_event_pairs
-- uses: audit_trial_balance, judged_payments
SELECT 'audit_events' AS audit_name, 'sport_events' AS subject, loaded_at, count(rule_id) AS errors
FROM sport_events LEFT JOIN event_failures USING (row_id) GROUP BY row_id, loaded_at
UNION ALL
SELECT 'audit_payroll', 'payroll', loaded_at, count(rule_id)
FROM payroll LEFT JOIN payroll_failures USING (row_id) GROUP BY row_id, loaded_at
UNION ALL
SELECT 'audit_players', 'players', loaded_at, count(rule_id)
FROM players LEFT JOIN player_failures USING (row_id) GROUP BY row_id, loaded_at
UNION ALL
SELECT 'audit_player_contracts', NULL, NULL, fails::INT FROM player_event_pairs
UNION ALL
SELECT 'audit_trial_balance', 'trial_balance', loaded_at, (rule_id IS NOT NULL)::INT
FROM trial_balance JOIN audit_trial_balance USING (row_id)
UNION ALL
SELECT 'audit_vendor_payments', 'vendor_payments', loaded_at, (rule_id IS NOT NULL)::INT
FROM judged_payments
