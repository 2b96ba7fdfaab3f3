WITH winners AS (
    SELECT transaction_id, report_id, is_fraud AS verdict, count(*) OVER (PARTITION BY transaction_id) AS n
    FROM (SELECT DISTINCT * FROM label_reports WHERE is_fraud IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT transaction_id, t.is_fraud AS old_label, coalesce(verdict, t.is_fraud) AS is_fraud, report_id,
       coalesce(n, 0) AS n_verdicts, coalesce(verdict <> t.is_fraud, false) AS changed
FROM card_transactions t
LEFT JOIN winners USING (transaction_id)
