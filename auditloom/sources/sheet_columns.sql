-- Every column of the five sheets, with its type.
SELECT table_name, column_name, data_type, column_name NOT IN ('row_id', 'loaded_at') AS is_business
FROM information_schema.columns
WHERE table_name IN ('sport_events', 'payroll', 'players', 'trial_balance', 'vendor_payments')
