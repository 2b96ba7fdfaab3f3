WITH inputs AS MATERIALIZED (SELECT * FROM {{transaction_inputs}} WHERE model_name = 'linear')
SELECT row_id AS transaction_id, feature, input_value,
       weight * (input_value - avg(input_value) OVER (PARTITION BY feature)) AS phi,
       (SELECT base_margin FROM model_configs WHERE model_name = 'linear')
           + (SELECT sum(weight * input_value) / count(DISTINCT row_id) FROM inputs) AS base_value
FROM inputs
