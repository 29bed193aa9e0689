-- uses: player_failures
SELECT row_id, rule_id, error FROM players LEFT JOIN player_failures USING (row_id)
