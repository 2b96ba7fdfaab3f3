WITH links AS {{card_links}}
SELECT t.card1, count(DISTINCT p_emaildomain) AS n_domains, count(DISTINCT device_info) AS n_devices,
       (SELECT count(*) FROM links WHERE links.card1 = t.card1) AS n_linked_cards
FROM card_transactions t
LEFT JOIN tx_identity USING (transaction_id)
WHERE t.card1 IS NOT NULL
GROUP BY t.card1
