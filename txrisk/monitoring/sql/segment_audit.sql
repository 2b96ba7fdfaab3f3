WITH live AS (
    SELECT is_fraud, (score >= 0.446)::INT AS flagged,
           coalesce(card6, '(missing)') AS card_type, coalesce(product_cd, '(missing)') AS product,
           CASE WHEN transaction_amt IS NULL OR isnan(transaction_amt) THEN '(missing)'
                WHEN transaction_amt < 50 THEN 'low'
                WHEN transaction_amt < 200 THEN 'mid' WHEN transaction_amt < 1000 THEN 'high' ELSE 'top' END AS bucket
    FROM {{labelled_scores}}
    WHERE model_name = 'champion'
)
SELECT coalesce(card_type, '(all)') AS card6, coalesce(product, '(all)') AS product_cd,
       coalesce(bucket, '(all)') AS amount_bucket,
       count(*) AS n_scored, sum(is_fraud)::BIGINT AS n_fraud, sum(flagged)::BIGINT AS n_flagged,
       avg(flagged) AS flag_rate,
       avg(flagged) FILTER (is_fraud = 1) AS recall,
       avg(flagged) FILTER (is_fraud = 0) AS fpr,
       fpr / (SELECT nullif(avg(flagged), 0) FROM live WHERE is_fraud = 0) AS fpr_ratio
FROM live
GROUP BY CUBE (card_type, product, bucket)
