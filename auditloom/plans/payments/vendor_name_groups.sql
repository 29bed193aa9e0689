-- Two forms are one edit apart if their common start and end leave one character of the longer.
-- uses: clean_vendor_payments
WITH RECURSIVE names AS (
    SELECT name_1, count(*) AS row_count,
        translate(regexp_replace(name_1, '[^\p{L}\p{Nd}]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form
    FROM clean_vendor_payments
    WHERE name_1 IS NOT NULL
    GROUP BY name_1
), candidates AS (
    SELECT a.name_1, b.name_1 AS other, a.form AS x, b.form AS y,
        greatest(length(a.form), length(b.form)) - 1 AS common
    FROM names AS a JOIN names AS b
        ON left(a.form, 3) = left(b.form, 3) OR right(a.form, 3) = right(b.form, 3)
), links AS (
    SELECT name_1, other
    FROM candidates
    WHERE name_1 = other OR (x = y AND x != '') OR (
        least(length(x), length(y)) >= greatest(8, common) AND list_bool_or([
            left(x, n) = left(y, n) AND right(x, common - n) = right(y, common - n)
            FOR n IN range(common + 1)
        ]))
), reached AS (
    FROM links
    UNION
    SELECT reached.name_1, links.other FROM reached JOIN links ON reached.other = links.name_1
)
SELECT own.name_1, own.row_count,
    first(member.name_1 ORDER BY member.row_count DESC, member.name_1) AS standard_name,
    count(*) AS group_names
FROM names AS own JOIN reached USING (name_1) JOIN names AS member ON member.name_1 = reached.other
GROUP BY own.name_1, own.row_count
