-- uses: player_failures
SELECT *, row_number() OVER (ORDER BY row_id, rule_no) - 1 AS sno FROM player_failures
