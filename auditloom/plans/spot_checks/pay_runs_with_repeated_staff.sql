-- uses: clean_payroll
SELECT company_description, pay_period,
    if(count(empl_id) > count(DISTINCT empl_id), 'failed', 'passed') AS status,
    CASE WHEN status = 'failed' THEN 'An employee is paid twice in the month.' END AS error
FROM clean_payroll
GROUP BY company_description, pay_period
