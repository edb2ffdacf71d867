-- Distinct users of the 7 and 30 days up to each day.
WITH logs AS (
  SELECT DISTINCT user_id,
         CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date
  FROM log_records WHERE event_time IS NOT NULL
), days AS (
  SELECT DISTINCT date FROM logs
)
SELECT d.date, count(DISTINCT user_id) FILTER (l.date > d.date - 7) AS weekly_active_users,
       count(DISTINCT user_id) AS monthly_active_users
FROM days d JOIN logs l ON l.date <= d.date AND l.date > d.date - 30 GROUP BY d.date
