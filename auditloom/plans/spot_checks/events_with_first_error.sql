-- uses: event_failures
SELECT row_id, event_name, arg_min(rule_id, rule_no) AS rule_id, arg_min(error, rule_no) AS error
FROM clean_sport_events LEFT JOIN event_failures USING (row_id)
GROUP BY row_id, event_name
