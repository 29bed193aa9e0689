-- uses: clean_vendor_payments
SELECT row_id, name_1, invoice_date, payment_date
FROM clean_vendor_payments
WHERE payment_date < invoice_date
