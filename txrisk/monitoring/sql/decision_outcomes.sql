SELECT transaction_id, s.card1, score,
       CASE WHEN score IS NULL THEN 'unscored' WHEN score >= 0.99 THEN 'blocked' WHEN score >= 0.446 THEN 'flagged'
            ELSE 'legitimate' END AS decision,
       is_fraud, ['TN', 'FN', 'FP', 'TP'][1 + is_fraud + 2 * (score >= 0.446)::INT] AS outcome
FROM (
    SELECT DISTINCT transaction_id, card1, nullif(score, 'NaN'::DOUBLE) AS score
    FROM score_log
    WHERE model_name = 'champion'
) s
LEFT JOIN card_transactions USING (transaction_id)
