-- uses: clean_payroll
SELECT row_id, empl_id, pay_period, gross_salary FROM clean_payroll WHERE iban IS NULL
