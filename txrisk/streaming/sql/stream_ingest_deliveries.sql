WITH lines AS MATERIALIZED {{last_lines}}
SELECT t.transaction_id, t.cells[2]::INT AS is_fraud, t.cells[3]::BIGINT AS transaction_dt,
       t.cells[4]::DOUBLE AS transaction_amt,
       hour(TIMESTAMP '2017-11-30' + to_seconds(transaction_dt))::INT AS tx_hour,
       (isodow(TIMESTAMP '2017-11-30' + to_seconds(transaction_dt)) - 1)::INT AS tx_day_of_week,
       i.cells IS NOT NULL AS has_identity, i.cells[40] AS device_type, i.cells[41] AS device_info
FROM lines t
LEFT JOIN lines i ON i.transaction_id = t.transaction_id AND i.kind = 'identity'
WHERE t.kind = 'transaction'
