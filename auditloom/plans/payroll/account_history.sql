-- uses: clean_payroll
WITH periods AS (
    SELECT empl_id, pay_period, iban
    FROM clean_payroll
    WHERE empl_id IS NOT NULL AND pay_period IS NOT NULL AND iban IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY empl_id, pay_period ORDER BY loaded_at DESC, row_id DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY empl_id ORDER BY pay_period)
        - row_number() OVER (PARTITION BY empl_id, iban ORDER BY pay_period) AS island
    FROM periods
), runs AS (
    SELECT empl_id, iban, min(pay_period) AS valid_from, count(*) AS period_count
    FROM islands
    GROUP BY empl_id, iban, island
)
SELECT empl_id, valid_from,
    lead(valid_from) OVER (PARTITION BY empl_id ORDER BY valid_from) AS valid_to,
    iban, period_count,
    valid_from > min(valid_from) OVER (PARTITION BY empl_id, iban) AS used_before
FROM runs
