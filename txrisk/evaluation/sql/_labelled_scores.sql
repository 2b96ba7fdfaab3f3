-- Each model's distinct scores of known transactions.
SELECT model_name, transaction_id, score, scored_at, is_fraud, transaction_amt, card6, product_cd
FROM (SELECT DISTINCT * FROM score_log WHERE NOT isnan(score))
JOIN card_transactions USING (transaction_id)
