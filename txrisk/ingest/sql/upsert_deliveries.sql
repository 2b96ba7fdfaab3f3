WITH changes AS (SELECT * FROM {{last_lines}} WHERE kind = 'transaction')
SELECT transaction_id, cells[2]::INT AS is_fraud, cells[3]::BIGINT AS transaction_dt,
       cells[4]::DOUBLE AS transaction_amt,
       list_count(cells)::INT AS n_filled,
       if(transaction_id IN (SELECT transaction_id FROM card_transactions), 'updated', 'inserted') AS action,
       file_name
FROM changes
UNION ALL
SELECT transaction_id, is_fraud, transaction_dt, max(number) FILTER (column_name = 'transaction_amt'),
       (count(*) FILTER (NOT is_missing))::INT, 'kept', NULL
FROM {{joined_cells}} ANTI JOIN changes USING (transaction_id)
WHERE column_no <= 394
GROUP BY transaction_id, is_fraud, transaction_dt
