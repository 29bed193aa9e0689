-- uses: payroll_failures
WITH periods AS (
    SELECT DISTINCT empl_id, pay_period, unnest(range(1, 10)) AS rule_no
    FROM payroll
    WHERE empl_id IS NOT NULL AND pay_period IS NOT NULL
), judged AS (
    SELECT *, EXISTS (
        FROM payroll_failures AS f
        WHERE f.empl_id = p.empl_id AND f.pay_period = p.pay_period AND f.rule_no = p.rule_no
    ) AS fails
    FROM periods AS p
), history AS (
    SELECT *, lag(fails) OVER months AS failed_before, lead(pay_period) OVER months AS next_period,
        count(*) FILTER (fails) OVER months AS failures_so_far
    FROM judged
    WINDOW months AS (PARTITION BY empl_id, rule_no ORDER BY pay_period)
)
SELECT empl_id, 'HR' || rule_no AS rule_id,
    if(last(next_period ORDER BY pay_period) IS NULL, 'open', 'closed') AS status,
    min(pay_period) AS first_period, max(pay_period) AS last_period,
    last(next_period ORDER BY pay_period) AS closed_period,
    count(*) AS failed_periods,
    count(*) FILTER (failures_so_far > 1 AND NOT failed_before) AS reopenings
FROM history
WHERE fails
GROUP BY empl_id, rule_no
