-- uses: player_event_pairs
SELECT sno, player_row_id, event_row_id,
    CASE WHEN fails THEN 'Player contract dates does not fall within the event period.' END AS error
FROM player_event_pairs
