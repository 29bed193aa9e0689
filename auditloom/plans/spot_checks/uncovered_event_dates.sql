-- uses: player_event_pairs
SELECT player_row_id, event_row_id, contract_start, contract_end, event_start_date, event_end_date
FROM player_event_pairs
WHERE fails AND COLUMNS('^contract_|_date$') IS NOT NULL
