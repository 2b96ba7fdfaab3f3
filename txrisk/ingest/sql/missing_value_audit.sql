SELECT column_name,
       CASE column_name WHEN 'transaction_id' THEN 'key' WHEN 'is_fraud' THEN 'label' WHEN 'transaction_dt' THEN 'time'
            ELSE if(is_text, 'categorical', 'numeric') END AS column_role,
       count(*) FILTER (is_missing) AS n_missing,
       100 * n_missing / count(*) AS missing_pct,
       100000 * n_missing > 50005 * count(*) AS dropped
FROM {{joined_cells}}
GROUP BY column_name, is_text
