-- uses: clean_players, player_failures
SELECT row_id, player_team, arg_min(rule_id, rule_no) AS rule_id, arg_min(error, rule_no) AS error,
    count(rule_no) AS failure_count
FROM clean_players LEFT JOIN player_failures USING (row_id)
GROUP BY row_id, player_team
