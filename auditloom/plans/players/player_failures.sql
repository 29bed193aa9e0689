-- Every registration and rule that it breaks.
WITH cells AS (
    SELECT row_id, unnest([*COLUMNS('^player_')]) AS value, unnest(range(1, 24))::INT AS rule_no
    FROM players
)
SELECT row_id, rule_no, 'PL' || rule_no AS rule_id,
    [
        'Missing event category ID',
        'Missing player gender',
        'Missing player nationality',
        'Missing player Emirates ID',
        'Missing player residence',
        'Missing player date of birth',
        'Missing player age',
        'Missing player classification (in Arabic)',
        'Missing player classification (in English)',
        'Missing player sport (in Arabic)',
        'Missing player sport (in English)',
        'Missing player team',
        'Missing player height',
        'Missing player weight',
        'Missing player BMI',
        'Missing player social status',
        'Missing player position',
        'Missing player contract sign date',
        'Missing player contract end date',
        'Missing player contract duration',
        'Missing player in national squad',
        'Missing player notes (in Arabic)',
        'Missing player notes (in English)'
    ][rule_no] AS error
FROM cells
WHERE value = 'DNP'
