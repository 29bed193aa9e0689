-- uses: events_error_summary, payroll_error_summary, player_failures
-- uses: ledger_error_summary, payments_error_summary
SELECT suite, error, error_count, row_number() OVER (ORDER BY place, error) - 1 AS sno
FROM (
    SELECT 1 AS place, 'sport_events' AS suite, error, error_count FROM events_error_summary
    UNION ALL SELECT 2, 'payroll', error, error_count FROM payroll_error_summary
    UNION ALL SELECT 3, 'players', error, count(*) FROM player_failures GROUP BY error
    UNION ALL SELECT 4, 'trial_balance', error, error_count FROM ledger_error_summary
    UNION ALL SELECT 5, 'vendor_payments', error, error_count FROM payments_error_summary
)
