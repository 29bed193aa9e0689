-- The answers of the rehearsal client.
-- uses: segment_prompts
SELECT subject, segment,
    CASE WHEN length(user_message) % 7 != 0 THEN sha256(user_message) END AS response,
    CASE WHEN length(user_message) % 7 = 0 THEN 'refused' END AS call_error
FROM segment_prompts
