WITH paid AS (
    SELECT transaction_id, coalesce(nullif(transaction_amt, 'NaN'::DOUBLE), 0) AS amount,
           TIMESTAMP '2017-11-30' + to_seconds(transaction_dt) AS paid_at, date_trunc('month', paid_at)::DATE AS month_start
    FROM card_transactions
), decided AS (
    SELECT * FROM label_reports WHERE channel = 'chargeback' AND is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC, report_id DESC) = 1
), weeks AS (
    SELECT month_start, (greatest(epoch_us(reported_at) - epoch_us(paid_at), 0) // 604800000000)::INT AS lag_weeks,
           count(*) AS n_chargebacks, sum(amount) AS lost_amount
    FROM paid JOIN decided USING (transaction_id) WHERE is_fraud = 1 GROUP BY ALL
)
SELECT month_start, lag_weeks, n_transactions, n_chargebacks, lost_amount,
       sum(n_chargebacks) OVER so_far / n_transactions AS cumulative_rate,
       sum(lost_amount + 15 * n_chargebacks) OVER so_far AS cumulative_loss_low,
       sum(lost_amount + 100 * n_chargebacks) OVER so_far AS cumulative_loss_high
FROM weeks JOIN (SELECT month_start, count(*) AS n_transactions FROM paid GROUP BY ALL) USING (month_start)
WINDOW so_far AS (PARTITION BY month_start ORDER BY lag_weeks)
