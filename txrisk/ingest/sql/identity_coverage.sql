SELECT segment, count(*) AS n_total,
       count(*) FILTER (matched) AS n_matched,
       count(*) FILTER (NOT matched) AS n_unmatched,
       n_matched / n_total AS coverage,
       avg(is_fraud) FILTER (matched) AS fraud_rate_matched,
       avg(is_fraud) FILTER (NOT matched) AS fraud_rate_unmatched
FROM (
    SELECT unnest([coalesce(product_cd, '(missing)'), '(all)']) AS segment, is_fraud,
           transaction_id IN (SELECT transaction_id FROM tx_identity) AS matched
    FROM card_transactions
)
GROUP BY segment
