-- Every pair that the contract check judges, and whether it fails.
-- uses: clean_players, clean_sport_events
WITH contracts AS (
    SELECT *, list_transform(
        [player_contract_signing_date, player_contract_end_date],
        lambda typed: CASE
            WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND typed NOT LIKE '0000%' THEN try_cast(typed AS TIMESTAMP) END
    ) AS term
    FROM clean_players
    WHERE player_event_category_id IS DISTINCT FROM 'DNP'
)
SELECT row_number() OVER (ORDER BY p.row_id, e.row_id) - 1 AS sno,
    p.row_id AS player_row_id, e.row_id AS event_row_id, player_event_category_id AS category_id,
    term[1] AS contract_start, term[2] AS contract_end, event_start_date, event_end_date,
    (term[1] <= event_start_date AND term[2] >= event_end_date) IS NOT TRUE
        AND NOT (p.blank AND e.blank IS NOT FALSE) AS fails
FROM contracts AS p
LEFT JOIN clean_sport_events AS e ON player_event_category_id IS NOT DISTINCT FROM event_category_id
QUALIFY player_contract_signing_date IS DISTINCT FROM 'DNP'
