-- Each model's point with the best F2 on the grid, or at 0.5 if F2 is 0 everywhere.
SELECT * FROM {{tuning_points}}
WHERE f2 > 0 OR threshold = 0.5
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY threshold = 0.5, f2 DESC, threshold) = 1
