-- Ordered pairs of different cards that share a domain or device of at most 20 cards.
WITH rare AS (
    SELECT * FROM (
        SELECT DISTINCT card1, kind, used
        FROM (SELECT * FROM card_transactions LEFT JOIN tx_identity USING (transaction_id))
             UNPIVOT (used FOR kind IN (p_emaildomain, device_info))
        WHERE card1 IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY kind, used) <= 20
)
SELECT DISTINCT a.card1, b.card1 AS partner FROM rare a JOIN rare b USING (kind, used) WHERE a.card1 <> b.card1
