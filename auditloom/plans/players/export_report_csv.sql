-- uses: clean_players, player_failures
SELECT row_id, rule_id, error, player_team, player_notes_ar, player_notes_en
FROM clean_players LEFT JOIN player_failures USING (row_id)
