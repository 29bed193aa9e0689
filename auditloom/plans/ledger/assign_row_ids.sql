SELECT file_id, line_no,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS file_row,
    row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_id
FROM ledger_exports
WHERE line_no != 1 AND line_text != ''
