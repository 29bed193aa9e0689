-- uses: clean_vendor_payments
WITH shares AS (
    SELECT column_name, date_trunc('month', invoice_date)::DATE AS invoice_month,
        coalesce(typed, '') AS value,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, invoice_month) AS share
    FROM clean_vendor_payments UNPIVOT INCLUDE NULLS (typed FOR column_name IN (payt, name_1, item_text))
    WHERE invoice_date IS NOT NULL
    GROUP BY column_name, invoice_month, value
), earlier AS (
    SELECT column_name, (invoice_month + INTERVAL 1 MONTH)::DATE AS invoice_month, value,
        share AS earlier_share
    FROM shares
)
SELECT column_name, invoice_month,
    sum(abs(coalesce(share, 0) - coalesce(earlier_share, 0))) / 2 AS distance,
    count(*) - count(earlier_share) AS new_values, count(*) - count(share) AS vanished_values
FROM shares FULL JOIN earlier USING (column_name, invoice_month, value)
GROUP BY ALL
HAVING count(share) > 0 AND count(earlier_share) > 0
