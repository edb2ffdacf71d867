-- First UTC day of each user, and first day with a sign-up.
WITH logs AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date
  FROM log_records
)
SELECT user_id, min(date) AS first_seen_date, min(date) FILTER (event_name = 'sign_up') AS first_sign_up_date
FROM logs WHERE user_id IS NOT NULL GROUP BY user_id
