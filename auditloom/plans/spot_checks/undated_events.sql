-- uses: clean_sport_events
SELECT row_id, event_name, event_category_id
FROM clean_sport_events
WHERE event_start_date IS NULL AND event_end_date IS NULL
