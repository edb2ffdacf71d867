-- Runs of consecutive days on which a user was active.
WITH days AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS date
  FROM log_records
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), marked AS (
  SELECT *, coalesce(date - lag(date) OVER (PARTITION BY user_id ORDER BY date) > 1, true) AS begins FROM days
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY date) AS run FROM marked
)
SELECT user_id, min(date) AS first_day, max(date) AS last_day, count(*) AS active_days
FROM numbered
GROUP BY user_id, run
