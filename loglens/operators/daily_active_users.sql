-- Distinct non-null users per UTC day of event_time, newest first.
WITH logs AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date
  FROM log_records
)
SELECT date, count(DISTINCT user_id) AS distinct_users
FROM logs WHERE date IS NOT NULL GROUP BY date ORDER BY date DESC
