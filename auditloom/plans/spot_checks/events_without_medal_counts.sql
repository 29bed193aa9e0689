-- uses: event_failures
SELECT row_id, event_name, event_type
FROM clean_sport_events JOIN event_failures USING (row_id)
WHERE rule_id = 'EV9'
