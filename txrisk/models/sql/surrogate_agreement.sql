WITH scores AS MATERIALIZED {{batch_score}}
SELECT f.decision AS full_decision, s.decision AS surrogate_decision, count(*) AS n_total,
       count(*) FILTER (is_fraud = 1) AS n_fraud, n_total / (SELECT count(*) FROM card_transactions) AS share,
       avg(abs(f.score - s.score)) AS mean_abs_gap
FROM scores f JOIN scores s USING (transaction_id) JOIN card_transactions USING (transaction_id)
WHERE f.model_name = 'full' AND s.model_name = 'surrogate'
GROUP BY f.decision, s.decision
