-- uses: clean_payroll
WITH accounts AS (
    SELECT row_id, empl_id, iban, replace(iban, ' ', '') AS packed,
        regexp_full_match(packed, '[A-Za-z]{2}[0-9]{2}[A-Za-z0-9]{11,30}') AS shaped,
        array_to_string(list_transform(
            string_split(upper(packed[5:] || packed[:4]), ''),
            lambda letter: greatest(strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', letter) - 1, 0)
        ), '') AS digits
    FROM clean_payroll
    WHERE iban IS NOT NULL
)
SELECT row_id, empl_id, iban, if(shaped, 'checksum', 'shape') AS reason
FROM accounts
WHERE NOT shaped
    OR list_reduce(string_split('0' || digits, '')::INT[], lambda rest, d: (rest * 10 + d) % 97) != 1
