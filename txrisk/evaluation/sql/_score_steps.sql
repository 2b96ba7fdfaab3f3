-- Per model and distinct score: the rows of each class that have it, and that have at least it.
SELECT model_name, score AS threshold,
       count(*) FILTER (is_fraud = 1) AS frauds, count(*) FILTER (is_fraud = 0) AS legits,
       (sum(frauds) OVER falling)::BIGINT AS tp, (sum(legits) OVER falling)::BIGINT AS fp,
       tp / nullif(sum(frauds) OVER (PARTITION BY model_name), 0) AS tpr,
       fp / nullif(sum(legits) OVER (PARTITION BY model_name), 0) AS fpr
FROM {{labelled_scores}}
GROUP BY model_name, score
WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
