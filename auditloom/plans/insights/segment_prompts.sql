-- uses: audit_trial_balance, payroll_failures, judged_payments
WITH counts AS (
    SELECT 'trial_balance' AS subject, company_code::VARCHAR AS segment, error, count(*) AS n
    FROM trial_balance JOIN audit_trial_balance USING (row_id) GROUP BY ALL
    UNION ALL
    SELECT 'payroll', company_description, error, count(DISTINCT if(rule_no = 10, empl_id, row_id))
    FROM payroll_failures GROUP BY ALL
    UNION ALL
    SELECT 'vendor_payments', name_1, error, count(*) FROM judged_payments GROUP BY ALL
)
SELECT subject, segment, 'You are an experienced data analyst.' AS system_message,
    'Analyze the data in ' || string_agg(error || ': ' || n, chr(10) ORDER BY error)
        || ' to generate key insights.' AS user_message
FROM counts
WHERE error IS NOT NULL
GROUP BY subject, segment
