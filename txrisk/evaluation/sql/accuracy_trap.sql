SELECT model_name, accuracy, pr_auc, (n_scored - n_fraud) / n_scored AS all_legit_accuracy,
       max(accuracy) OVER () - min(accuracy) OVER () AS accuracy_range,
       max(pr_auc) OVER () - min(pr_auc) OVER () AS pr_auc_range
FROM {{tuned_points}}
JOIN {{ranking_metrics}} USING (model_name)
