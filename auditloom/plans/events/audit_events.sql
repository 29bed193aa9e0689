-- uses: event_failures
SELECT row_number() OVER (ORDER BY row_id, rule_no) - 1 AS sno, row_id, rule_id, error
FROM sport_events LEFT JOIN event_failures USING (row_id)
