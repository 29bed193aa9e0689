-- The messages and chart labels of the payroll rules.
SELECT rule_no, 'HR' || rule_no AS rule_id, error, coalesce(label, error) AS label
FROM (VALUES
    (1, 'Calculated gross salary does not match with system gross salary.',
        'Calculated vs System Gross Salary Mismatch'),
    (2, 'Emirates ID cannot be empty.', 'Empty Emirates ID'),
    (3, 'Phone number should not be empty.', 'Empty Phone Number'),
    (4, 'Email address should not be empty.', 'Empty Email Address'),
    (5, 'Bank name should not be empty.', 'Empty Bank Name'),
    (6, 'IBAN should not be empty.', 'Empty IBAN'),
    (7, 'Date of birth not in YYYY-MM-DD format.', 'Date Format Incorrect - DOB'),
    (8, 'Joining date not in YYYY-MM-DD format.', 'Date Format Incorrect - Joining Date'),
    (9, 'Emirates ID expiry date not in YYYY-MM-DD format.', 'Date Format Incorrect - EID Expiry'),
    (10, 'One employee cannot have more than one account.', NULL)
) AS rules (rule_no, error, label)
