-- Each request's first receipt among those that came within a day of the payment.
SELECT * FROM score_requests
WHERE received_at <= requested_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
