WITH RECURSIVE links AS MATERIALIZED {{card_links}},
cards AS (
    SELECT card1, count(*) AS n, sum(is_fraud) AS frauds FROM card_transactions WHERE card1 IS NOT NULL GROUP BY ALL
),
reach (card1, reached) AS (
    SELECT card1, card1 FROM cards
    UNION
    SELECT reach.card1, partner FROM reach JOIN links ON links.card1 = reached
)
SELECT card1, network_id, count(*) OVER network AS n_cards, (sum(n) OVER network)::BIGINT AS n_transactions,
       (sum(frauds) OVER network)::BIGINT AS n_fraud
FROM cards JOIN (SELECT card1, min(reached) AS network_id FROM reach GROUP BY ALL) USING (card1)
WINDOW network AS (PARTITION BY network_id)
