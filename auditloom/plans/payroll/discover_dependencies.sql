-- uses: clean_payroll
WITH names AS (
    SELECT unnest(['empl_id', 'company_description', 'emirates_id', 'phone_number', 'email_address',
                   'bank_bankname', 'iban', 'date_of_birith']) AS name
), cells AS (
    UNPIVOT (
        SELECT row_id, empl_id::VARCHAR AS empl_id, company_description, emirates_id, phone_number,
            email_address, bank_bankname, iban, date_of_birith
        FROM clean_payroll
    ) ON COLUMNS(* EXCLUDE row_id)
), together AS (
    SELECT k.name AS key_column, v.name AS value_column, k.value AS key, v.value, count(*) AS n
    FROM cells AS k JOIN cells AS v USING (row_id)
    GROUP BY ALL
), keys AS (
    SELECT key_column, value_column, key, sum(n) AS n, max(n) AS most, count(*) AS variants
    FROM together
    GROUP BY ALL
)
SELECT key_column, value_column, coalesce(sum(n), 0)::BIGINT AS compared_rows,
    count(key) AS key_count, count(*) FILTER (variants > 1) AS conflicting_keys,
    coalesce(sum(n - most), 0)::BIGINT AS deviating_rows
FROM (SELECT k.name AS key_column, v.name AS value_column FROM names AS k JOIN names AS v ON k.name != v.name)
LEFT JOIN keys USING (key_column, value_column)
GROUP BY ALL
