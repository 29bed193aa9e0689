-- uses: clean_payroll
SELECT empl_id, count(DISTINCT iban) AS iban_count,
    list(DISTINCT iban ORDER BY iban) FILTER (iban IS NOT NULL) AS ibans,
    list(row_id ORDER BY row_id) AS row_ids
FROM clean_payroll
WHERE empl_id IS NOT NULL
GROUP BY empl_id
HAVING iban_count > 1
