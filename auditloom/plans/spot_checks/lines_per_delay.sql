SELECT micros // 86400000000 - (micros % 86400000000 < 0)::INT AS payment_delays, count(*) AS line_count
FROM (SELECT epoch_us(payment_date) - epoch_us(invoice_date) AS micros FROM vendor_payments)
GROUP BY ALL
