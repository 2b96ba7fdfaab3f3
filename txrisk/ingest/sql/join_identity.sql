WITH records AS (SELECT DISTINCT * FROM tx_identity),
filled AS (
    SELECT transaction_id, (count(*) FILTER (NOT is_missing))::INT AS n_identity_filled
    FROM {{joined_cells}}
    WHERE starts_with(column_name, 'id_') OR starts_with(column_name, 'device_')
    GROUP BY ALL
)
SELECT t.transaction_id, is_fraud, r.transaction_id IS NOT NULL AS has_identity,
       nullif(id_01, 'NaN'::DOUBLE) AS id_01, nullif(id_02, 'NaN'::DOUBLE) AS id_02,
       id_31, device_type, device_info, n_identity_filled
FROM card_transactions t
JOIN filled f ON f.transaction_id = t.transaction_id
LEFT JOIN records r ON r.transaction_id = t.transaction_id
