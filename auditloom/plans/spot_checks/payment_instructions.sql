-- uses: clean_payroll
SELECT row_id, bank_bankname AS bank, iban AS account, gross_salary AS amount FROM clean_payroll
