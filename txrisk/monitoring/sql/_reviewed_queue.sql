-- Each entry of the review queue with its first analyst verdict, if any.
SELECT q.transaction_id, score, scored_at, report_id, reported_at, is_fraud,
       reported_at <= scored_at + INTERVAL 24 HOURS AS in_time
FROM score_log q
LEFT JOIN label_reports r
       ON r.transaction_id = q.transaction_id
      AND channel = 'review' AND is_fraud IS NOT NULL AND reported_at >= scored_at
WHERE model_name = 'champion' AND score >= 0.446 AND score < 0.99
QUALIFY row_number() OVER (PARTITION BY q.transaction_id ORDER BY reported_at, report_id) = 1
