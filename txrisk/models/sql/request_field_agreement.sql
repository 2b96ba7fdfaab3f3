-- Each transaction is scored twice: as it is, and with the fill value for what a request does not carry.
WITH inputs AS MATERIALIZED (
    SELECT model_name, {'id': row_id, 'as_request': as_request} AS row_id, feature, i.weight,
           CASE WHEN NOT as_request OR feature = 'tx_day_of_week' THEN input_value
                WHEN feature IN (SELECT column_name FROM (DESCRIBE score_requests)) THEN input_value
                WHEN is_numeric THEN (fill_number - center) / spread
                ELSE coalesce(list_position(categories, fill_text), 0) - 1 END AS input_value
    FROM (SELECT *, unnest([false, true]) AS as_request FROM {{transaction_inputs}} WHERE model_name = 'full') i
    JOIN model_features USING (model_name, feature)
), scores AS MATERIALIZED (
    SELECT row_id.id AS transaction_id, row_id.as_request, score, decision FROM {{scores_of_inputs}}
)
SELECT c.decision AS complete_decision, r.decision AS request_decision, count(*) AS n_total,
       count(*) FILTER (is_fraud = 1) AS n_fraud, n_total / (SELECT count(*) FROM card_transactions) AS share,
       avg(abs(c.score - r.score)) AS mean_abs_gap
FROM scores c JOIN scores r USING (transaction_id) JOIN card_transactions USING (transaction_id)
WHERE NOT c.as_request AND r.as_request
GROUP BY c.decision, r.decision
