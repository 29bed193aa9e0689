-- uses: clean_players
SELECT row_id, player_dob
FROM clean_players
WHERE regexp_full_match(player_dob, '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}\n?') IS NOT TRUE
