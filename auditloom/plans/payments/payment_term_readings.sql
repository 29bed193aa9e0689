-- uses: judged_payments
SELECT payment_year, payt, count(*) AS payments,
    count(*) FILTER (payment_delays + po_payment_term IS NULL) AS not_comparable,
    count(*) FILTER (payment_delays = po_payment_term) AS flagged_as_written,
    count(*) FILTER (payment_delays != po_payment_term) + not_comparable AS flagged_exact_day,
    count(*) FILTER (payment_delays > po_payment_term) + not_comparable AS flagged_late
FROM judged_payments
GROUP BY payment_year, payt
