WITH live AS (
    SELECT model_name,
           count(*) FILTER (score >= 0.446 AND is_fraud = 0) AS fp,
           count(*) FILTER (score < 0.446 AND is_fraud = 1) AS fn,
           8 * fp AS friction_low, 15 * fp AS friction_high,
           coalesce(sum(transaction_amt) FILTER (score < 0.446 AND is_fraud = 1 AND NOT isnan(transaction_amt)), 0)
               AS missed_amount,
           5 * fn + fp AS weighted_errors
    FROM {{labelled_scores}}
    GROUP BY model_name
), cheapest AS (
    SELECT model_name, threshold AS cheapest_threshold, 5 * fn + fp AS cheapest_errors
    FROM {{tuning_points}}
    WHERE threshold <> 0.5
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cheapest_errors, threshold) = 1
)
SELECT * FROM live JOIN cheapest USING (model_name)
