-- uses: employees_with_several_accounts
SELECT row_id, empl_id, pay_period, iban, iban_count
FROM clean_payroll JOIN employees_with_several_accounts USING (empl_id)
