SELECT transaction_id, card1,
       nullif(count(card1) OVER last_5m, 0) AS n_5m,
       nullif(count(card1) OVER last_1h, 0) AS n_1h,
       nullif(count(card1) OVER last_24h, 0) AS n_24h,
       sum(amount) OVER last_5m AS amount_5m,
       sum(amount) OVER last_1h AS amount_1h,
       sum(amount) OVER last_24h AS amount_24h
FROM (
    SELECT *, CASE WHEN card1 IS NOT NULL THEN coalesce(nullif(transaction_amt, 'NaN'::DOUBLE), 0) END AS amount
    FROM card_transactions
)
WINDOW last_5m AS (PARTITION BY card1 ORDER BY transaction_dt RANGE 300 PRECEDING),
       last_1h AS (PARTITION BY card1 ORDER BY transaction_dt RANGE 3600 PRECEDING),
       last_24h AS (PARTITION BY card1 ORDER BY transaction_dt RANGE 86400 PRECEDING)
