SELECT model_name, miss_weight, miss_weight * fn + fp AS weighted_errors, threshold, fp, fn
FROM (SELECT *, unnest(generate_series(5, 20))::INT AS miss_weight FROM {{tuning_points}} WHERE threshold <> 0.5)
QUALIFY row_number() OVER (PARTITION BY model_name, miss_weight ORDER BY weighted_errors, threshold) = 1
