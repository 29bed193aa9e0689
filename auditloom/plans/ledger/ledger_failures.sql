-- Every ledger row and row rule that it breaks; place orders the rules.
-- uses: clean_trial_balance
SELECT row_id, place, if(place < 20, 'FI' || place, 'NN' || (place - 20)) AS rule_id, error
FROM clean_trial_balance, LATERAL (VALUES
    (1, 'Company code cannot be less than 1010', company_code < 1010 OR company_code IS NULL),
    (3, 'Starting balance cannot be less than or greater than 0.', starting_balance IS DISTINCT FROM 0),
    (5, 'Asset accounts cannot have credit side balances.',
        account_type = 'Asset' AND credit_balance < 0),
    (6, 'Liability accounts cannot have debit side balances.',
        account_type = 'Liability' AND debit_balance > 0),
    (7, 'Revenue accounts cannot have debit side balances.',
        account_type = 'Revenue' AND debit_balance > 0),
    (8, 'Expense accounts cannot have credit side balances.',
        account_type = 'Expense' AND credit_balance < 0),
    (9, 'Equity accounts cannot have debit side balances.',
        account_type = 'Equity' AND debit_balance > 0),
    (10, 'Other system/ control accounts should not have a balance.',
        account_type = 'Other System/Control Accounts' AND ending_balance > 0),
    (11, 'Other system/ control accounts should not have a balance.',
        account_type = 'Other System/Control Accounts' AND ending_balance < 0),
    (21, 'not_nullable', company_code IS NULL),
    (22, 'not_nullable', account_type IS NULL),
    (23, 'not_nullable', starting_balance IS NULL),
    (24, 'not_nullable', debit_balance IS NULL),
    (25, 'not_nullable', credit_balance IS NULL),
    (26, 'not_nullable', ending_balance IS NULL)
) AS rules (place, error, broken)
WHERE broken AND NOT blank
