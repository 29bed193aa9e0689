-- uses: missing_tokens
WITH lines AS (
    SELECT file_id, line_no, (SELECT list(token) FROM missing_tokens) AS tokens,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){7}') AS shaped,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) AS texts
    FROM ledger_exports
    WHERE line_no != 1
), fields AS (
    SELECT *, list_transform(texts, lambda t: if(list_contains(tokens, t), NULL, t)) AS f FROM lines
), judged AS (
    SELECT file_id, line_no,
        CASE WHEN NOT shaped THEN 'bad_shape'
            WHEN list_bool_or([t IS NOT NULL AND NOT (regexp_full_match(t, '[+-]?\d+')
                    AND try_cast(t AS BIGINT) IS NOT NULL) FOR t IN [f[1], f[4]]])
                OR list_bool_or([NOT regexp_full_match(t, '[+-]?\d+(\.\d+)?') FOR t IN f[5:7]])
                THEN 'bad_value'
            ELSE 'loaded' END AS status,
        CASE WHEN status = 'loaded' THEN f END AS v
    FROM fields
)
SELECT file_id, line_no, status, v[1]::BIGINT AS company_code, v[2] AS account_name,
    v[3] AS account_type, v[4]::BIGINT AS starting_balance, v[5]::DOUBLE AS debit_balance,
    v[6]::DOUBLE AS credit_balance, v[7]::DOUBLE AS ending_balance
FROM judged
