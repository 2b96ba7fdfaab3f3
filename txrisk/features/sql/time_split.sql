SELECT transaction_id, is_fraud, transaction_dt,
       if(row_number() OVER (ORDER BY transaction_dt DESC, transaction_id DESC) <= round(0.2 * count(*) OVER ()),
          'validation', 'train') AS split
FROM card_transactions
