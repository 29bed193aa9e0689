-- uses: payroll_failures
WITH companies AS (
    SELECT company_description, count(*) AS row_count,
        count(*) FILTER (row_id IN (SELECT row_id FROM payroll_failures WHERE rule_no < 10))
            AS failed_rows,
        count(DISTINCT empl_id) FILTER (accounts > 1) AS employees
    FROM (
        SELECT *, count(DISTINCT iban) OVER (PARTITION BY company_description, empl_id) AS accounts
        FROM clean_payroll
    )
    GROUP BY company_description
)
SELECT company_description, row_count, failed_rows,
    CASE WHEN failed_rows = 0 THEN employees END AS failed_employees,
    CASE WHEN failed_rows > 0 THEN 'rows_failed' WHEN employees > 0 THEN 'accounts_failed'
        ELSE 'passed' END AS outcome
FROM companies
