SELECT file_name, line_no, status,
       cells[1]::BIGINT AS transaction_id, cells[3]::DOUBLE AS id_02, cells[32] AS id_31,
       cells[40] AS device_type, cells[41] AS device_info, list_count(cells)::INT AS n_filled
FROM {{parsed_lines}}
WHERE kind = 'identity'
