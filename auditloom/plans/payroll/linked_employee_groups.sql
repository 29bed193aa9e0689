-- uses: clean_payroll
WITH RECURSIVE numbers AS (
    SELECT DISTINCT empl_id, kind,
        translate(replace(number, ' ', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS packed
    FROM clean_payroll, LATERAL (VALUES (1, iban), (2, emirates_id)) AS held (kind, number)
    WHERE empl_id IS NOT NULL AND regexp_matches(number, '[0-9]')
), links AS (
    SELECT DISTINCT a.empl_id, b.empl_id AS other
    FROM numbers AS a JOIN numbers AS b USING (kind, packed)
), reached AS (
    FROM links
    UNION
    SELECT reached.empl_id, links.other FROM reached JOIN links ON reached.other = links.empl_id
)
SELECT empl_id, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY empl_id
HAVING group_size > 1
