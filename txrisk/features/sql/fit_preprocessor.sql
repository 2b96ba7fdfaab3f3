SELECT column_name AS feature, feature_no, NOT is_text AS is_numeric, fill_number, center, spread, fill_text,
       nullif(count(DISTINCT category), 0) AS n_categories
FROM {{prepared_cells}}
WHERE is_train
GROUP BY ALL
