-- uses: clean_payroll
WITH cells AS (
    SELECT row_id, column_name, raw_value,
        translate(trim(raw_value, ' ' || chr(10)), '٠١٢٣٤٥٦٧٨٩', '0123456789') AS typed,
        try_cast(regexp_extract_all(typed, '[0-9]+') AS INT[]) AS parts,
        len(list_distinct(regexp_extract_all(typed, '[-/.]'))) = 1 AS one_separator
    FROM clean_payroll
    UNPIVOT (raw_value FOR column_name IN (date_of_birith, joining_date, national_expiry_date))
    WHERE (regexp_full_match(raw_value, '\d{4}-\d\d-\d\d')
        AND try_cast(raw_value AS DATE) >= DATE '0001-01-01') IS NOT TRUE
), attempts AS (
    SELECT *,
        CASE WHEN one_separator AND regexp_full_match(typed, '\d{4}([-/.]\d\d?){2}( \d\d:\d\d:\d\d)?')
                THEN 'year_first'
            WHEN one_separator AND regexp_full_match(typed, '(\d\d?[-/.]){2}\d{4}') THEN 'day_first'
            WHEN regexp_full_match(typed, '\d{5}') THEN 'serial' END AS tried,
        CASE tried WHEN 'year_first' THEN try(make_date(parts[1], parts[2], parts[3]))
            WHEN 'day_first' THEN try(make_date(parts[3], parts[2], parts[1]))
            WHEN 'serial' THEN DATE '1899-12-30' + parts[1] END AS found
    FROM cells
)
SELECT row_id, column_name, raw_value,
    if(year(found) >= 1900, tried, 'unreadable') AS reading,
    if(year(found) >= 1900, found, NULL) AS repaired_date
FROM attempts
