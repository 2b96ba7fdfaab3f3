-- Each transaction's features with the values that the rows before 2018-05-01 give them.
WITH features AS MATERIALIZED (
    SELECT *, transaction_dt < 13132800 AS is_train FROM {{snapshot_cells}}
    WHERE column_name NOT IN ('transaction_id', 'is_fraud', 'transaction_dt')
), medians AS (
    SELECT column_name, (row_number() OVER (ORDER BY is_text, column_no) - 1)::INT AS feature_no,
           CASE WHEN NOT is_text THEN coalesce(median(number) FILTER (is_train), 0) END AS fill_number
    FROM features GROUP BY column_name, is_text, column_no
), modes AS (
    SELECT column_name, text AS most_used FROM features WHERE is_train AND text IS NOT NULL GROUP BY column_name, text
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text) = 1
), filled AS MATERIALIZED (
    SELECT *, CASE WHEN is_text THEN coalesce(most_used, '') END AS fill_text,
           coalesce(number, fill_number) AS filled_number, coalesce(text, fill_text) AS category
    FROM features JOIN medians USING (column_name) LEFT JOIN modes USING (column_name)
), scales AS (
    SELECT column_name, avg(filled_number) AS center,
           if(min(filled_number) = max(filled_number), 1, stddev_pop(filled_number)) AS spread
    FROM filled WHERE is_train GROUP BY column_name
), codes AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS known_code
    FROM (SELECT DISTINCT column_name, category FROM filled WHERE is_train AND is_text)
)
SELECT *, coalesce(known_code, -1)::INT AS code
FROM filled LEFT JOIN scales USING (column_name) LEFT JOIN codes USING (column_name, category)
