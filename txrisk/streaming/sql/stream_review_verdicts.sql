SELECT transaction_id, score, scored_at,
       CASE WHEN in_time THEN if(is_fraud = 1, 'confirmed', 'cleared') ELSE 'overdue' END AS status,
       CASE WHEN in_time THEN report_id END AS report_id,
       CASE WHEN in_time THEN reported_at END AS reported_at
FROM {{reviewed_queue}}
