-- uses: player_failures
WITH failures AS (SELECT *, count(*) OVER (PARTITION BY rule_no) AS total FROM player_failures)
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, a.total AS rows_a, b.total AS rows_b,
    count(*) AS rows_both, count(*) / (a.total + b.total - count(*)) AS overlap,
    count(*) * (SELECT count(*) FROM players) / (a.total * b.total) AS lift
FROM failures AS a JOIN failures AS b ON a.row_id = b.row_id AND a.rule_no < b.rule_no
GROUP BY a.rule_id, b.rule_id, a.total, b.total
