-- Each model's confusion counts and rates at every tuning threshold.
WITH trials AS (SELECT *, NULL AS period, unnest({{tuning_thresholds}}) AS threshold FROM {{labelled_scores}})
SELECT * EXCLUDE (period) FROM {{confusion_of_trials}}
