-- uses: judged_payments
SELECT row_id, payment_delays, rule_id, error, line_count, last_loaded_at FROM judged_payments
