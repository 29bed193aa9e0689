-- uses: clean_vendor_payments
SELECT row_id, name_1, line_amount FROM clean_vendor_payments WHERE line_amount > 50000
