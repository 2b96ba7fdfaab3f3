-- The cells of the kept columns. Rounded half to even, a percentage exceeds 50.00 if it is above 50.005.
WITH cells AS MATERIALIZED {{joined_cells}}
SELECT * FROM cells
WHERE column_name IN (
    SELECT column_name FROM cells GROUP BY ALL HAVING 100000 * sum(is_missing::INT) <= 50005 * count(*)
)
