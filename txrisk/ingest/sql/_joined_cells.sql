-- One row per transaction and joined column. A missing value is null in both text and number.
WITH columns AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text, row_number() OVER () AS column_no
    FROM (DESCRIBE SELECT * FROM {{joined}})
), as_text AS (
    SELECT transaction_id AS id, is_fraud AS label, transaction_dt AS dt, COLUMNS(*)::VARCHAR FROM {{joined}}
)
SELECT id AS transaction_id, label AS is_fraud, dt AS transaction_dt, column_name, column_no, is_text,
       CASE WHEN is_text THEN cell END AS text,
       CASE WHEN NOT is_text THEN nullif(try_cast(cell AS DOUBLE), 'NaN'::DOUBLE) END AS number,
       text IS NULL AND number IS NULL AS is_missing
FROM (FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, label, dt)))))
JOIN columns USING (column_name)
