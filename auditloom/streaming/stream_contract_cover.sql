-- uses: player_event_pairs
SELECT player_row_id, event_row_id, category_id FROM player_event_pairs WHERE fails
