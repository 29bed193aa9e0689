-- uses: clean_players, player_failures
SELECT player_team, 'You are an experienced data analyst.' AS system_message,
    'Analyze the data in ' || string_agg(error || ': ' || n, chr(10) ORDER BY error)
        || ' and generate insights.' AS user_message,
    0.2::DOUBLE AS temperature, 0.2::DOUBLE AS top_p, 2048 AS max_tokens, false AS stream
FROM (
    SELECT player_team, error, count(*) AS n
    FROM clean_players JOIN player_failures USING (row_id)
    GROUP BY ALL
)
GROUP BY player_team
