-- uses: clean_players
WITH cells AS (
    SELECT row_id, field, english, found_arabic,
        count(*) OVER (PARTITION BY field, english, found_arabic) AS uses
    FROM clean_players, LATERAL (VALUES
        ('sport', player_sport_en, player_sport_ar),
        ('classification', player_classification_en, player_classification_ar)
    ) AS fields (field, english, found_arabic)
    WHERE english != 'DNP' AND found_arabic != 'DNP'
)
SELECT row_id, field, english, found_arabic,
    first_value(found_arabic) OVER (same ORDER BY uses DESC, found_arabic) AS expected_arabic,
    max(uses) OVER same / count(*) OVER same AS support
FROM cells
WINDOW same AS (PARTITION BY field, english)
QUALIFY found_arabic != expected_arabic
