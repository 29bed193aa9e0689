-- uses: clean_vendor_payments
SELECT line.row_id, count(*) AS match_count,
    first(earlier.row_id ORDER BY earlier.invoice_date DESC, earlier.row_id) AS nearest_row_id
FROM clean_vendor_payments AS line JOIN clean_vendor_payments AS earlier USING (name_1, line_amount)
WHERE line_amount > 0 AND line.purchase_order != earlier.purchase_order
    AND earlier.invoice_date BETWEEN line.invoice_date - INTERVAL 168 HOUR AND line.invoice_date
    AND (earlier.invoice_date < line.invoice_date OR earlier.row_id < line.row_id)
GROUP BY line.row_id
