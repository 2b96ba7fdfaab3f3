-- Transactions with their calendar columns.
SELECT * EXCLUDE (moment),
       hour(moment)::INT AS tx_hour,
       (isodow(moment) - 1)::INT AS tx_day_of_week,
       day(moment)::INT AS tx_day_of_month,
       month(moment)::INT AS tx_month
FROM (SELECT *, TIMESTAMP '2017-11-30' + to_seconds(transaction_dt) AS moment FROM card_transactions)
