SELECT *, coalesce(observed >= minimum, false) AS passed, bool_and(passed) OVER (PARTITION BY model_name) AS all_passed
FROM (
    SELECT model_name, unnest(['recall', 'precision', 'f2', 'pr_auc']) AS gate,
           unnest([recall, precision, f2, pr_auc]) AS observed, unnest([0.8, 0.5, 0.7, 0.75])::DOUBLE AS minimum
    FROM {{tuned_points}}
    JOIN {{ranking_metrics}} USING (model_name)
)
