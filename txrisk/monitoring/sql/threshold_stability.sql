WITH trials AS (
    SELECT *, date_trunc('month', scored_at)::DATE AS period, unnest({{tuning_thresholds}}) AS threshold
    FROM {{labelled_scores}}
), points AS {{confusion_of_trials}},
best AS (
    SELECT * FROM points WHERE f2 > 0 OR threshold = 0.5
    QUALIFY row_number() OVER (PARTITION BY model_name, period ORDER BY threshold = 0.5, f2 DESC, threshold) = 1
)
SELECT b.model_name, b.period AS month_start, b.threshold AS best_threshold, b.f2 AS best_f2,
       earlier.threshold AS carried_threshold, p.f2 AS carried_f2
FROM best b
LEFT JOIN best earlier ON earlier.model_name = b.model_name AND earlier.period + INTERVAL 1 MONTH = b.period
LEFT JOIN points p ON p.model_name = b.model_name AND p.period = b.period AND p.threshold = earlier.threshold
