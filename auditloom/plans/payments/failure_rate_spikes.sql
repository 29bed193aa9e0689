-- uses: clean_vendor_payments
WITH days AS (
    SELECT rule_id, loaded_at::DATE AS load_day, count(*) AS row_count,
        count(*) FILTER (broken) AS failed_rows
    FROM clean_vendor_payments,
        LATERAL (VALUES ('PR1', payt IS NULL), ('PR2', purchase_requisition IS NULL)) AS r (rule_id, broken)
    GROUP BY ALL
), compared AS (
    SELECT today.*, coalesce(sum(earlier.row_count), 0)::BIGINT AS base_rows,
        coalesce(sum(earlier.failed_rows), 0)::BIGINT AS base_failed
    FROM days AS today LEFT JOIN days AS earlier
        ON today.rule_id = earlier.rule_id AND today.load_day - earlier.load_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, failed_rows >= 3 AND base_rows > 0 AND failed_rows * base_rows > 3 * base_failed * row_count
    AS spike
FROM compared
