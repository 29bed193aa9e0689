-- uses: clean_players, clean_sport_events
SELECT category_id, count(player) AS player_rows, count(event) AS event_rows,
    CASE WHEN event_rows = 0 THEN 'no_event' WHEN player_rows = 0 THEN 'no_player'
        ELSE if(player_rows = 1, 'one', 'many') || '_to_' || if(event_rows = 1, 'one', 'many')
    END AS relation,
    player_rows * greatest(event_rows, 1) AS joined_rows
FROM (
    SELECT player_event_category_id AS category_id, row_id AS player FROM clean_players
    UNION ALL BY NAME
    SELECT event_category_id AS category_id, row_id AS event FROM clean_sport_events
)
WHERE category_id IS DISTINCT FROM 'DNP'
GROUP BY category_id
