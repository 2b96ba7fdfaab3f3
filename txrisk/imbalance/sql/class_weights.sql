SELECT transaction_id, is_fraud,
       count(*) OVER () / (count(DISTINCT is_fraud) OVER () * count(*) OVER (PARTITION BY is_fraud)) AS balanced_weight,
       if(is_fraud = 1, sum(1 - is_fraud) OVER () / sum(is_fraud) OVER (), 1) AS tree_weight
FROM card_transactions
