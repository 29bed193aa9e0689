-- uses: clean_payroll
WITH accounts AS (
    SELECT empl_id, iban, min(loaded_at) AS first_seen
    FROM clean_payroll
    WHERE empl_id IS NOT NULL AND iban IS NOT NULL
    GROUP BY ALL
)
SELECT empl_id, count(*) AS iban_count,
    list(iban ORDER BY first_seen, iban)[1] AS first_iban,
    list(iban ORDER BY first_seen, iban)[2] AS second_iban,
    list(first_seen ORDER BY first_seen)[2] AS conflict_at
FROM accounts
GROUP BY empl_id
HAVING iban_count > 1
