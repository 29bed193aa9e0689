-- uses: judged_payments
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY payment_year, name_1) AS payments
    FROM judged_payments
    WHERE name_1 IS NOT NULL AND payment_year IS NOT NULL
)
SELECT payment_year, rule_id, (row_number() OVER (ranking ORDER BY count(*) DESC, name_1))::INT AS place,
    name_1, count(*) AS failed_payments, payments, count(*) / sum(count(*)) OVER ranking AS failure_share
FROM named
WHERE rule_id IS NOT NULL
GROUP BY payment_year, rule_id, name_1, payments
WINDOW ranking AS (PARTITION BY payment_year, rule_id)
QUALIFY place <= 10
