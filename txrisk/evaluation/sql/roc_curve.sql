SELECT model_name, tp, fp, threshold, tpr, fpr
FROM {{score_steps}}
WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
QUALIFY row_number() OVER falling = 1 OR lead([frauds, legits]) OVER falling IS DISTINCT FROM [frauds, legits]
UNION ALL
SELECT DISTINCT model_name, 0, 0, NULL, 0, 0 FROM {{labelled_scores}}
