-- Ranking metrics per model and period of an enclosing table "scored". ROC-AUC comes from mid-ranks.
SELECT model_name, period, count(*) AS n_scored, count(*) FILTER (is_fraud = 1) AS n_fraud,
       n_fraud / n_scored AS base_rate,
       avg(fraud_share_from_here) FILTER (is_fraud = 1) AS pr_auc,
       (avg(mid_rank) FILTER (is_fraud = 1) - (n_fraud + 1) / 2) / nullif(n_scored - n_fraud, 0) AS roc_auc
FROM (
    SELECT *, avg(is_fraud) OVER (PARTITION BY model_name, period ORDER BY score DESC) AS fraud_share_from_here,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scored
    WINDOW rising AS (PARTITION BY model_name, period ORDER BY score)
)
GROUP BY model_name, period
