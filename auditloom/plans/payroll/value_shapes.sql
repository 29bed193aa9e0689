-- uses: clean_payroll
SELECT column_name,
    value.regexp_replace('[^\P{Nd}0-9]', '#', 'g').regexp_replace('[0-9]', '9', 'g')
        .regexp_replace('[A-Z]', 'A', 'g').regexp_replace('[a-z]', 'a', 'g') AS shape,
    count(*) AS row_count, min(row_id) AS first_row_id,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM clean_payroll UNPIVOT (
    value FOR column_name
    IN (date_of_birith, joining_date, national_expiry_date, emirates_id, phone_number, iban)
)
GROUP BY column_name, shape
