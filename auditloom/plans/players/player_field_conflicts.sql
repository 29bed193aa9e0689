WITH readings AS (
    SELECT row_id,
        [CASE WHEN regexp_full_match(typed, '[+-]?\d+(\.\d+)?') THEN try_cast(typed AS DOUBLE) END
         FOR typed IN [player_height_cm, player_weight_kg, player_bmi, player_contract_duration_in_years]]
            AS n,
        [CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND typed NOT LIKE '0000%' THEN try_cast(typed AS TIMESTAMP) END
         FOR typed IN [player_dob, player_contract_signing_date, player_contract_end_date]] AS t
    FROM players
)
SELECT row_id, rule_id, error
FROM readings, LATERAL (VALUES
    ('BMI', 'BMI does not follow from height and weight',
        abs(n[3] - n[2] / nullif((n[1] / 100) * (n[1] / 100), 0)) > 0.5),
    ('DURATION', 'Contract duration does not follow from its dates',
        abs(n[4] - floor(date_diff('second', t[2], t[3]) / 86400) / 365.25) > 0.5),
    ('ENDS', 'Contract ends before it is signed', t[3] < t[2]),
    ('BORN', 'Contract is signed before the player is born', t[2] < t[1])
) AS rules (rule_id, error, broken)
WHERE broken
