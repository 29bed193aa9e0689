-- uses: document_words
-- The sizes and targets of source_mix. Each pass caps the sources that are over, and shares the rest anew.
WITH RECURSIVE sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM document_words GROUP BY source
),
passes AS (
    SELECT 0::DOUBLE AS rate
    UNION
    SELECT (
        SELECT sum(if(weight * rate > 3 * source_size, -2, 1) * source_size)
            / sum(weight) FILTER (weight * rate <= 3 * source_size)
        FROM sources
    )
    FROM passes
)
SELECT doc_id, len(words) AS size, source_size,
    least(weight * (SELECT max(rate) FROM passes), 3 * source_size) AS target
FROM document_words d JOIN sources s ON d.source IS NOT DISTINCT FROM s.source
