-- uses: totalled_payroll
SELECT row_id, calculated_gross_salary, gross_salary FROM totalled_payroll
