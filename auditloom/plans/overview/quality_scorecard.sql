-- uses: audited_units
SELECT coalesce(sheet, 'all') AS subject, coalesce(loaded, 'all') AS load_month,
    count(*) AS checked_units, count(*) FILTER (errors > 0) AS failed_units,
    count(*) FILTER (errors = 0) / count(*) AS pass_rate
FROM (SELECT subject AS sheet, strftime(loaded_at, '%Y-%m') AS loaded, errors FROM audited_units)
WHERE sheet IS NOT NULL
GROUP BY CUBE (sheet, loaded)
HAVING count(*) > 0
