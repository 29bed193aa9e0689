-- uses: clean_payroll
SELECT empl_id, count(DISTINCT iban) AS iban_count
FROM clean_payroll
WHERE empl_id IS NOT NULL
GROUP BY empl_id
