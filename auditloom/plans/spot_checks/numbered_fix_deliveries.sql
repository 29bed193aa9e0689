SELECT fix_id, fixed_at, row_number() OVER () - 1 AS row_id FROM payroll_fixes
