-- Per kind of file and transaction, the last good line.
SELECT kind, cells[1]::BIGINT AS transaction_id, file_name, cells
FROM {{parsed_lines}}
WHERE status = 'ok'
WINDOW last_first AS (PARTITION BY kind, cells[1]::BIGINT ORDER BY delivered_at DESC, file_name DESC, line_no DESC)
QUALIFY row_number() OVER last_first = 1
