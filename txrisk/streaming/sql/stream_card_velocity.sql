WITH requests AS (SELECT *, coalesce(nullif(transaction_amt, 'NaN'::DOUBLE), 0) AS amount FROM {{timely_requests}})
SELECT r.request_id, r.card1,
       count(*) FILTER (seen.requested_at >= r.requested_at - INTERVAL 1 HOUR) AS n_1h,
       count(*) AS n_24h,
       sum(seen.amount) FILTER (seen.requested_at >= r.requested_at - INTERVAL 1 HOUR) AS amount_1h,
       sum(seen.amount) AS amount_24h
FROM requests r
JOIN requests seen
  ON seen.card1 = r.card1 AND (seen.received_at, seen.request_id) <= (r.received_at, r.request_id)
 AND seen.requested_at BETWEEN r.requested_at - INTERVAL 24 HOURS AND r.requested_at
GROUP BY r.request_id, r.card1
