-- uses: judged_payments
SELECT error,
    ['PO Missing Payment Terms', 'PO Missing Requisition', 'Payment Date and Term Mis-match'][rule_no]
        AS label,
    count(*) AS error_count, row_number() OVER (ORDER BY rule_no) - 1 AS sno
FROM judged_payments
WHERE rule_no IS NOT NULL
GROUP BY rule_no, error
