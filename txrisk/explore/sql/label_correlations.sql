SELECT *,
       if(r IS NULL, NULL, row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, column_name))::INT AS place,
       coalesce(place <= 30, false) AS is_top
FROM (
    SELECT column_name, count(number) AS n_pairs, nullif(corr(number, is_fraud), 'NaN'::DOUBLE) AS r
    FROM {{snapshot_cells}}
    WHERE NOT is_text AND column_name <> 'is_fraud'
    GROUP BY column_name
)
