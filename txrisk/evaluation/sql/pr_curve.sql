SELECT model_name, tp + fp AS n_flagged, threshold, tp, tp / (tp + fp) AS precision, tpr AS recall FROM {{score_steps}}
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 0, 1, 0 FROM {{labelled_scores}}
