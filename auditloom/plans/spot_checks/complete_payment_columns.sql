-- uses: clean_vendor_payments
UNPIVOT (
    SELECT CASE WHEN count(COLUMNS(* EXCLUDE blank)) = count(*) THEN 'passed' ELSE 'failed' END
    FROM clean_vendor_payments
) ON COLUMNS(*) INTO NAME column_name VALUE status
