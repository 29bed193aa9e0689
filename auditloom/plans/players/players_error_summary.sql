-- uses: player_failures, audit_player_contracts
SELECT suite, error, count(*) AS error_count, row_number() OVER (ORDER BY suite DESC, error) - 1 AS sno
FROM (
    SELECT 'players' AS suite, error FROM player_failures
    UNION ALL
    SELECT 'contracts', error FROM audit_player_contracts WHERE error IS NOT NULL
)
GROUP BY suite, error
