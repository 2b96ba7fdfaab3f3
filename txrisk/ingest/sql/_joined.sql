-- Transaction, identity and calendar columns, before any is dropped.
SELECT t.* EXCLUDE (tx_hour, tx_day_of_week, tx_day_of_month, tx_month),
       i.* EXCLUDE (transaction_id),
       tx_hour, tx_day_of_week, tx_day_of_month, tx_month
FROM {{timed_transactions}} t
LEFT JOIN (SELECT DISTINCT * FROM tx_identity) i ON i.transaction_id = t.transaction_id
