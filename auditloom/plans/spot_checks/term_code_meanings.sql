-- uses: judged_payments
SELECT payt, po_payment_term, sum(line_count)::BIGINT AS line_count FROM judged_payments GROUP BY ALL
