-- uses: document_words
-- The counts and the add-one unigram score of language_model_scores. A space stands for the end token.
WITH parts AS (
    SELECT doc_id, words, list_reduce(
        [ascii(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
        lambda crc, byte: list_reduce(
            range(8), lambda rest, _: xor(rest >> 1, (rest & 1) * 3988292384), xor(crc, byte)
        ),
        4294967295::BIGINT
    ).xor(4294967295) % 7 = 2 AS held_out
    FROM document_words
),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM parts),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
