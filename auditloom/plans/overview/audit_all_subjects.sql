-- uses: audited_units
WITH audits AS (
    SELECT 'audit_' || unnest(
        ['events', 'payroll', 'players', 'player_contracts', 'trial_balance', 'vendor_payments']
    ) AS audit_name
)
SELECT audit_name,
    CASE WHEN max(errors) > 0 OR audit_name = 'audit_trial_balance'
        AND EXISTS (FROM trial_balance WHERE company_code IS NULL OR starting_balance IS NULL)
        THEN 'failed' ELSE 'passed' END AS status,
    count(errors) AS checked_units, count(*) FILTER (errors > 0) AS failed_units,
    (coalesce(sum(errors), 0) + count(*) FILTER (errors = 0))::BIGINT AS report_rows
FROM audits LEFT JOIN audited_units USING (audit_name)
GROUP BY audit_name
