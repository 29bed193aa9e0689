-- Least squares in two steps: weight on height, then what is left on what height leaves of age.
-- uses: clean_players
WITH numbers AS (
    SELECT row_id, player_gender, coalesce(player_weight_kg, 'DNP') = 'DNP' AS wanted,
        list_transform(
            [player_height_cm, player_age, player_weight_kg],
            lambda typed: if(regexp_full_match(typed, '[+-]?\d+(\.\d+)?'), try_cast(typed AS DOUBLE), NULL)
        ) AS v
    FROM clean_players
    WHERE player_gender IN ('Male', 'Female')
), measured AS (
    SELECT *, v[1] AS height, v[2] AS age, if(v[3] BETWEEN 20 AND 200, v[3], NULL) AS weight
    FROM numbers
    WHERE v[1] BETWEEN 100 AND 230 AND v[2] BETWEEN 5 AND 80
), by_height AS (
    SELECT *, count(weight) OVER gender AS training_rows,
        regr_intercept(weight, height) OVER gender + regr_slope(weight, height) OVER gender * height
            AS first_guess,
        age - regr_intercept(age, height) FILTER (weight IS NOT NULL) OVER gender
            - regr_slope(age, height) FILTER (weight IS NOT NULL) OVER gender * height AS age_left
    FROM measured
    WINDOW gender AS (PARTITION BY player_gender)
), by_age AS (
    SELECT *, sum(age_left * age_left) FILTER (weight IS NOT NULL) OVER gender AS squares,
        sum(age_left * (weight - first_guess)) OVER gender AS products
    FROM by_height
    WINDOW gender AS (PARTITION BY player_gender)
)
SELECT row_id, player_gender, training_rows,
    CASE WHEN isfinite(squares) AND squares > 1e-9 THEN first_guess + products / squares * age_left END
        AS estimated_weight_kg
FROM by_age
WHERE wanted
