-- Confusion counts and rates of an enclosing table "trials", which pairs scores with thresholds.
SELECT model_name, period, threshold,
       count(*) FILTER (score >= threshold AND is_fraud = 1) AS tp,
       count(*) FILTER (score >= threshold AND is_fraud = 0) AS fp,
       count(*) FILTER (score < threshold AND is_fraud = 1) AS fn,
       count(*) FILTER (score < threshold AND is_fraud = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(5 * tp / nullif(5 * tp + 4 * fn + fp, 0), 0) AS f2,
       (tp + tn) / count(*) AS accuracy
FROM trials
GROUP BY model_name, period, threshold
