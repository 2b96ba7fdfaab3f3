WITH files AS (
    SELECT file_name,
           bool_or(line_no = 1 AND string_split(line_text, ',') @> ['transaction_id', 'is_fraud', 'transaction_dt'])
               AS has_required
    FROM csv_lines
    WHERE starts_with(file_name, 'transaction_')
    GROUP BY ALL
)
SELECT file_name, has_required, count(line_no) AS n_lines, count(transaction_id) AS n_ok,
       n_ok - count(DISTINCT transaction_id) AS n_repeated_ids,
       avg(is_fraud) AS fraud_rate,
       coalesce(has_required AND n_repeated_ids = 0 AND fraud_rate > 0.02 AND fraud_rate < 0.06, false) AS passed
FROM files
LEFT JOIN {{parse_transaction_csv}} USING (file_name)
GROUP BY file_name, has_required
