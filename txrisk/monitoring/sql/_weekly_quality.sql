-- Per model and week: ranking metrics, and counts and rates at the review threshold.
WITH scored AS (SELECT *, date_trunc('week', scored_at)::DATE AS period FROM {{labelled_scores}}),
trials AS (SELECT *, 0.446::DOUBLE AS threshold FROM scored)
SELECT model_name, period AS week_start, n_scored, n_fraud, tp, fp, fn, tn,
       tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS fpr,
       pr_auc, coalesce(pr_auc < 0.78, false) AS alert
FROM {{ranking_of_scored}}
JOIN {{confusion_of_trials}} USING (model_name, period)
