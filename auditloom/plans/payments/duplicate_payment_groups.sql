-- uses: judged_payments
SELECT row_id, line_count, distinct_lines, date_pairs,
    CASE WHEN distinct_lines = 1 THEN 'copies' WHEN date_pairs > 1 THEN 'separate_invoices'
        ELSE 'invoice_lines' END AS kind
FROM judged_payments
WHERE line_count > 1
