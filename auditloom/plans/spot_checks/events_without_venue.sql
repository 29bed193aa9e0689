-- uses: clean_sport_events
SELECT row_id, event_name, event_start_date FROM clean_sport_events WHERE event_venue = 'DNP'
