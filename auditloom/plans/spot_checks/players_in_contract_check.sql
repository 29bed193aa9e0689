-- uses: player_event_pairs
SELECT row_id AS player_row_id, player_event_category_id,
    player_contract_signing_date, player_contract_end_date
FROM clean_players
WHERE row_id IN (SELECT player_row_id FROM player_event_pairs)
