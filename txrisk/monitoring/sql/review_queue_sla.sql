SELECT scored_at::DATE AS queue_date, count(*) AS n_queued, count(*) FILTER (in_time) AS n_in_time,
       count(*) FILTER (NOT in_time) AS n_late, count(*) FILTER (in_time IS NULL) AS n_open,
       count(*) FILTER (is_fraud = 1) AS n_confirmed,
       avg(epoch_us(reported_at) - epoch_us(scored_at)) / 3600e6 AS mean_wait_hours
FROM {{reviewed_queue}}
GROUP BY queue_date
