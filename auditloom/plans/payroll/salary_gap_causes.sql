-- uses: payroll_failures
WITH gaps AS (
    SELECT row_id, gross_salary - calculated_gross_salary AS difference,
        if(isfinite(difference), difference, NULL) AS gap
    FROM totalled_payroll
    WHERE row_id IN (SELECT row_id FROM payroll_failures WHERE rule_no = 1)
), amounts AS (
    UNPIVOT clean_payroll
    ON COLUMNS('^basic_salary|_allowance$|^(over_time|gratification|monthly_reward|match_fee)$')
    INTO NAME component VALUE amount
), left_out AS (
    SELECT row_id, arg_min(component, cid) AS component
    FROM gaps JOIN amounts USING (row_id) JOIN pragma_table_info('payroll') ON name = component
    WHERE abs(gap) >= 1 AND abs(gap + amount) < 0.005
    GROUP BY row_id
)
SELECT row_id, gap,
    CASE WHEN gap IS NULL THEN 'missing_amount' WHEN abs(gap) < 0.005 THEN 'float_noise'
        WHEN abs(gap) < 1 THEN 'rounding' WHEN component IS NOT NULL THEN 'component_left_out'
        ELSE 'unexplained' END AS cause,
    component
FROM gaps LEFT JOIN left_out USING (row_id)
