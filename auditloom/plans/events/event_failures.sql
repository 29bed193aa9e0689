-- Every event and rule that it breaks.
-- uses: clean_sport_events
SELECT row_id, rule_no, 'EV' || rule_no AS rule_id, error
FROM clean_sport_events, LATERAL (VALUES
    (1, 'Missing event name', event_name = 'DNP'),
    (2, 'Missing event category', event_category = 'DNP'),
    (3, 'Missing event type', event_type = 'DNP'),
    (4, 'Missing event venue', event_venue = 'DNP'),
    (5, 'Missing event age group', event_age_group = 'DNP'),
    (6, 'Missing event Emirati winners', emiratis_winner = 'DNP'),
    (7, 'Missing event start and end dates', event_start_date IS NULL AND event_end_date IS NULL),
    (8, 'Missing medal information',
        regexp_full_match(
            gold_medals || ';' || silver_medals || ';' || bronze_medals || ';' || no_medals || ';',
            '([+-]?[0-9]+(\.[0-9]+)?;){4}')
        AND try_cast(gold_medals AS DOUBLE) + try_cast(silver_medals AS DOUBLE)
            + try_cast(bronze_medals AS DOUBLE) + try_cast(no_medals AS DOUBLE) = 0),
    (9, 'Missing medal information',
        gold_medals = 'DNP' AND silver_medals = 'DNP' AND bronze_medals = 'DNP' AND no_medals = 'DNP')
) AS rules (rule_no, error, broken)
WHERE broken AND NOT blank
