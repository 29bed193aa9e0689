-- uses: ledger_failures
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS sno,
    arg_min(rule_id, place) AS rule_id, arg_min(error, place) AS error
FROM trial_balance LEFT JOIN ledger_failures USING (row_id)
GROUP BY row_id
