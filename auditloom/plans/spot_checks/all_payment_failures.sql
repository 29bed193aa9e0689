-- uses: judged_payments
SELECT row_id, number AS rule_no, 'PR' || number AS rule_id, message AS error
FROM judged_payments, LATERAL (VALUES
    (1, 'Payment terms of a purchase order cannot be blank.', payt IS NULL),
    (2, 'Purchase orders should have a corresponding purchase requisition.', purchase_requisition IS NULL),
    (3, 'Payments made are not compliant with PO payment terms.', payment_delays = po_payment_term)
) AS rules (number, message, broken)
WHERE broken
