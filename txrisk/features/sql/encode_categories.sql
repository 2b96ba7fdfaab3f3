SELECT transaction_id, column_name AS feature, category, code FROM {{prepared_cells}} WHERE is_text
