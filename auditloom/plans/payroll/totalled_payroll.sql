-- Payroll with the sum of its salary components.
-- uses: clean_payroll
SELECT *,
    basic_salary + housing_allowance + social_allowance + living_allowance + transportation_allowance
        + supplementary_allowance + kids_allowance + ticket_allowance + telephone_allowance
        + other_allowance + over_time + supervisory_allowance + language_allowance + union_allowance
        + placement_allowance + gratification + deputation_allowance + monthly_reward
        + consolidate_allowance + acting_allowance + match_fee + basic_salary_part_timer
        AS calculated_gross_salary
FROM clean_payroll
