WITH replies AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(reply_body)
        THEN json_extract(reply_body, '$.choices[0]') END AS choice
    FROM model_replies
), chosen AS (
    SELECT request_id, reply_id, choice ->> '$.message.content' AS response,
        (choice ->> '$.finish_reason') IS NOT DISTINCT FROM 'length' AS cut_short
    FROM replies
    WHERE json_type(choice, '$.message.content') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, reply_id) = 1
)
SELECT request_id, if(reply_id IS NULL, 'retry', 'answered') AS status, attempts, reply_id, response,
    cut_short
FROM (SELECT request_id, count(DISTINCT reply_id) AS attempts FROM model_replies GROUP BY ALL)
LEFT JOIN chosen USING (request_id)
