WITH submitted AS (
    SELECT DISTINCT company_code, date_trunc('month', fiscal_period)::DATE AS period
    FROM trial_balance
    WHERE company_code IS NOT NULL AND fiscal_period IS NOT NULL
), expected AS (
    SELECT company_code,
        unnest(generate_series(min(period), (SELECT max(period) FROM submitted), INTERVAL 1 MONTH))::DATE
            AS period
    FROM submitted
    GROUP BY company_code
), absent AS (
    SELECT *, year(period) * 12 + month(period)
        - row_number() OVER (PARTITION BY company_code ORDER BY period) AS run
    FROM (FROM expected EXCEPT FROM submitted)
)
SELECT company_code, min(period) AS first_missing, max(period) AS last_missing,
    count(*)::INT AS missing_months, max(period) < (SELECT max(period) FROM submitted) AS resumed
FROM absent
GROUP BY company_code, run
