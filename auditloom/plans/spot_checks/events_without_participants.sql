-- uses: event_failures
SELECT row_id, event_name, gold_medals, silver_medals, bronze_medals, no_medals
FROM clean_sport_events JOIN event_failures USING (row_id)
WHERE rule_id = 'EV8'
