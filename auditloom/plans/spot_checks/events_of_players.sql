-- uses: clean_players, clean_sport_events
SELECT p.row_id AS player_row_id, e.row_id AS event_row_id, player_team, event_name, event_start_date
FROM clean_players AS p
LEFT JOIN clean_sport_events AS e ON player_event_category_id IS NOT DISTINCT FROM event_category_id
WHERE player_event_category_id IS DISTINCT FROM 'DNP'
