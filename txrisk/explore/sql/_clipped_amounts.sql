-- Each transaction's amount, at most 10,000; null if it is missing.
SELECT is_fraud, CASE WHEN NOT isnan(transaction_amt) THEN least(transaction_amt, 10000) END AS amount
FROM card_transactions
