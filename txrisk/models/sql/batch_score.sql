WITH inputs AS MATERIALIZED {{transaction_inputs}}
SELECT model_name, row_id AS transaction_id, margin, score, decision FROM {{scores_of_inputs}}
