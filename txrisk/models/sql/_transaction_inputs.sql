-- Each saved model's input per transaction and feature.
SELECT model_name, transaction_id AS row_id, feature, weight,
       if(is_numeric, (coalesce(number, fill_number) - center) / spread,
          coalesce(list_position(categories, coalesce(text, fill_text)), 0) - 1) AS input_value
FROM {{joined_cells}}
JOIN model_features ON feature = column_name
