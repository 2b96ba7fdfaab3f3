WITH observations (check_name, observed) AS (
    SELECT 'transaction_missing_columns', 3 - count(*)::DOUBLE FROM (DESCRIBE card_transactions)
    WHERE column_name IN ('transaction_id', 'is_fraud', 'transaction_dt')
    UNION ALL SELECT 'identity_missing_columns', 1 - count(*) FROM (DESCRIBE tx_identity)
    WHERE column_name = 'transaction_id'
    UNION ALL SELECT 'transaction_repeated_ids', count(*) - count(DISTINCT transaction_id) FROM card_transactions
    UNION ALL SELECT 'transaction_rows', count(*) FROM card_transactions
    UNION ALL SELECT 'transaction_columns', count(*) FROM (DESCRIBE card_transactions)
    UNION ALL SELECT 'identity_rows', count(*) FROM tx_identity
    UNION ALL SELECT 'fraud_rate', avg(is_fraud) FROM card_transactions
    UNION ALL SELECT 'join_extra_rows', count(*) - count(DISTINCT transaction_id)
    FROM card_transactions JOIN tx_identity USING (transaction_id)
)
SELECT check_name, observed,
       CASE check_name WHEN 'transaction_rows' THEN observed > 500000
                       WHEN 'transaction_columns' THEN observed > 300
                       WHEN 'identity_rows' THEN observed > 100000
                       WHEN 'fraud_rate' THEN observed > 0.02 AND observed < 0.06
                       ELSE observed = 0 END AS passed
FROM observations
