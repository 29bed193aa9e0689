-- uses: judged_payments
WITH RECURSIVE passes AS (
    SELECT payt, count(*) AS payments, 0 AS pass, list(payment_delays) AS kept
    FROM judged_payments
    WHERE payment_delays IS NOT NULL
    GROUP BY payt
    UNION ALL
    SELECT payt, payments, pass + 1, list_filter(kept, lambda days: abs(days - mean) <= reach) AS rest
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 0.000001 AS reach FROM passes)
    WHERE len(rest) < len(kept)
)
SELECT payt, payments, pass AS rounds, len(kept) AS kept_payments, list_min(kept) AS min_delay,
    list_max(kept) AS max_delay, list_stddev_pop(kept) AS stddev_delay
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY payt)
