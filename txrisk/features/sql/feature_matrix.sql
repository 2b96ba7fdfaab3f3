SELECT transaction_id, is_fraud, is_train,
       list(if(is_text, code, filled_number) ORDER BY feature_no) AS tree_inputs,
       list(if(is_text, code, (filled_number - center) / spread) ORDER BY feature_no) AS linear_inputs
FROM {{prepared_cells}}
GROUP BY ALL
