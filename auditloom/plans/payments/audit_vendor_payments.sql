-- uses: judged_payments
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS sno, payment_delays, po_payment_term,
    rule_id, error
FROM judged_payments
