-- Distinct non-null users with an exact 'sign_up' row, per UTC day, newest first.
WITH logs AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date
  FROM log_records
)
SELECT date, count(DISTINCT user_id) AS daily_new_users
FROM logs WHERE date IS NOT NULL AND event_name = 'sign_up' GROUP BY date ORDER BY date DESC
