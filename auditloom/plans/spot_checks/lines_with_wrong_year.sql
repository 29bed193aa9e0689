SELECT row_id, payment_year, payment_date, 'YEAR' AS rule_id,
    'Payment year is not the year of the payment date.' AS error
FROM vendor_payments
WHERE payment_year != year(payment_date)
