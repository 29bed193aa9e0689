-- uses: event_failures, payroll_failures, player_failures, player_event_pairs
-- uses: ledger_failure_cases, judged_payments
WITH rules AS (
    SELECT prefix || unnest(numbers) AS rule_id, checked_units
    FROM (VALUES
        ('EV', range(1, 10), (SELECT count(*) FROM sport_events)),
        ('HR', range(1, 10), (SELECT count(*) FROM payroll)),
        ('HR', [10], (SELECT count(DISTINCT empl_id) FROM payroll)),
        ('PL', range(1, 24), (SELECT count(*) FROM players)),
        ('CT', [1], (SELECT count(*) FROM player_event_pairs)),
        ('FI', [1, 3, 5, 6, 7, 8, 9, 10, 11], (SELECT count(*) FROM trial_balance)),
        ('FI', [2, 4], 1),
        ('PR', [1, 2, 3], (SELECT count(*) FROM judged_payments))
    ) AS suites (prefix, numbers, checked_units)
), failures AS (
    SELECT rule_id, row_id AS unit FROM event_failures
    UNION SELECT rule_id, if(rule_no = 10, empl_id, row_id) FROM payroll_failures
    UNION SELECT rule_id, row_id FROM player_failures
    UNION SELECT 'CT1', sno FROM player_event_pairs WHERE fails
    UNION SELECT rule_id, sno FROM ledger_failure_cases
    UNION SELECT 'PR1', row_id FROM judged_payments WHERE payt IS NULL
    UNION SELECT 'PR2', row_id FROM judged_payments WHERE purchase_requisition IS NULL
    UNION SELECT 'PR3', row_id FROM judged_payments WHERE payment_delays = po_payment_term
)
SELECT rule_id, if(count(unit) > 0, 'failed', 'passed') AS status, checked_units,
    count(unit) AS failed_units
FROM rules LEFT JOIN failures USING (rule_id)
GROUP BY rule_id, checked_units
