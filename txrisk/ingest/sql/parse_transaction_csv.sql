SELECT file_name, line_no, status,
       cells[1]::BIGINT AS transaction_id, cells[2]::INT AS is_fraud, cells[3]::BIGINT AS transaction_dt,
       cells[4]::DOUBLE AS transaction_amt, cells[11] AS card6, cells[16] AS p_emaildomain,
       list_count(cells)::INT AS n_filled,
       list_sum([coalesce(cell::DOUBLE, 0) FOR cell IN cells[56:394]]) AS v_sum
FROM {{parsed_lines}}
WHERE kind = 'transaction'
