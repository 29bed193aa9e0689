SELECT company_code, fiscal_period, count(*) AS row_count, count(*) - count(cents) AS unusable_rows,
    coalesce(sum(cents), 0)::BIGINT AS net_cents,
    CASE WHEN unusable_rows > 0 THEN 'incomplete' WHEN net_cents = 0 THEN 'passed' ELSE 'failed' END
        AS status
FROM (
    SELECT *, if(abs(ending_balance) <= 1e12, try_cast(round(ending_balance * 100) AS BIGINT), NULL) AS cents
    FROM trial_balance
)
GROUP BY company_code, fiscal_period
