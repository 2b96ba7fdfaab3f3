WITH scored AS (
    SELECT *, date_trunc('month', scored_at)::DATE AS period FROM {{labelled_scores}} WHERE model_name = 'champion'
), months AS {{ranking_of_scored}}
SELECT m.period AS month_start, m.n_scored, m.base_rate AS fraud_rate, m.pr_auc,
       m.base_rate - earlier.base_rate AS rate_shift,
       coalesce(abs(rate_shift) > 0.01, false) AS rate_trigger,
       coalesce(0.824 - m.pr_auc > 0.03, false) AS quality_trigger,
       rate_trigger OR quality_trigger AS retrain
FROM months m
LEFT JOIN months earlier ON earlier.period + INTERVAL 1 MONTH = m.period
