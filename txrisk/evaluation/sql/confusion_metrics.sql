WITH trials AS (SELECT *, NULL AS period, 0.5 AS threshold FROM {{labelled_scores}})
SELECT * EXCLUDE (period, threshold) FROM {{confusion_of_trials}}
