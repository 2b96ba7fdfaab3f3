WITH requests AS (
    SELECT *,
           list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day_name) - 1
               AS tx_day_of_week,
           (transaction_amt IS NULL OR isnan(transaction_amt) OR transaction_amt BETWEEN 0.01 AND 20000)
               AND (tx_hour IS NULL OR tx_hour BETWEEN 0 AND 23)
               AND (day_name IS NULL OR tx_day_of_week IS NOT NULL) AS is_valid
    FROM {{timely_requests}}
), sent AS (
    SELECT row_id, feature, text, nullif(try_cast(text AS DOUBLE), 'NaN'::DOUBLE) AS number
    FROM (SELECT request_id AS row_id, COLUMNS(*)::VARCHAR FROM requests)
         UNPIVOT (text FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
), inputs AS MATERIALIZED (
    SELECT model_name, row_id, feature, weight,
           if(is_numeric, (coalesce(number, fill_number) - center) / spread,
              coalesce(list_position(categories, coalesce(text, fill_text)), 0) - 1) AS input_value
    FROM (SELECT request_id AS row_id, 'full' AS model_name FROM requests)
    JOIN model_features USING (model_name)
    LEFT JOIN sent USING (row_id, feature)
)
SELECT request_id, requested_at, CASE WHEN is_valid THEN s.score END AS score,
       if(is_valid, s.decision, 'invalid') AS decision,
       CASE WHEN is_valid AND s.decision = 'flagged' THEN received_at + INTERVAL 24 HOURS END AS review_due
FROM requests
JOIN {{scores_of_inputs}} s ON row_id = request_id
