-- uses: clean_vendor_payments
SELECT name_1, invoice_date, row_id,
    row_number() OVER (ORDER BY name_1 NULLS LAST, invoice_date NULLS LAST, row_id) - 1 AS sno
FROM clean_vendor_payments
