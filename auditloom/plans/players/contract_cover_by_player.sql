-- uses: player_event_pairs
SELECT player_row_id, count(event_row_id) AS event_count,
    count(event_row_id) FILTER (fails) AS uncovered_events,
    min(event_start_date) FILTER (fails) AS first_uncovered_start,
    CASE WHEN event_count = 0 THEN 'no_event' WHEN uncovered_events = 0 THEN 'covered'
        WHEN bool_or(contract_start IS NULL OR contract_end IS NULL) THEN 'unreadable_contract'
        WHEN uncovered_events = event_count THEN 'uncovered' ELSE 'partly_covered' END AS verdict
FROM player_event_pairs
GROUP BY player_row_id
