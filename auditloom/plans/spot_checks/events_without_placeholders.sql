-- uses: clean_sport_events
SELECT CASE WHEN COLUMNS(* EXCLUDE blank)::VARCHAR != 'DNP' THEN COLUMNS(* EXCLUDE blank) END
FROM clean_sport_events
