-- Invoice lines merged into payments, each with its delay, term and first broken rule.
-- uses: clean_vendor_payments
WITH payments AS (
    SELECT purchase_requisition, purchase_order, name_1, payt, payment_year,
        epoch_us(payment_date) - epoch_us(invoice_date) AS delay_micros,
        min(row_id) AS row_id, count(*) AS line_count,
        arg_min(loaded_at, row_id) AS loaded_at, max(loaded_at) AS last_loaded_at,
        count(DISTINCT (invoice_date, payment_date)) AS date_pairs,
        count(DISTINCT (invoice_date, payment_date, line_amount, item_text)) AS distinct_lines
    FROM clean_vendor_payments
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *,
    delay_micros // 86400000000 - (delay_micros % 86400000000 < 0)::INT AS payment_delays,
    CASE WHEN payt IS NULL THEN 0
        ELSE try_cast(regexp_extract(right(payt, 2), '^ ?([+-]?\d+) ?$', 1) AS BIGINT)
    END AS po_payment_term,
    CASE WHEN payt IS NULL THEN 1 WHEN purchase_requisition IS NULL THEN 2
        WHEN payment_delays = po_payment_term THEN 3 END AS rule_no,
    'PR' || rule_no AS rule_id,
    ['Payment terms of a purchase order cannot be blank.',
     'Purchase orders should have a corresponding purchase requisition.',
     'Payments made are not compliant with PO payment terms.'][rule_no] AS error
FROM payments
