-- Days of which a metric differs from its weekday's median by more than 5 times the usual difference.
WITH metrics AS (
  UNPIVOT (SELECT * FROM daily_stats) ON average_session_duration, active_user_count, new_user_count INTO NAME metric VALUE value
), expected AS (
  SELECT *, median(value) OVER (PARTITION BY metric, dayofweek(date)) AS expected FROM metrics
), usual AS (
  SELECT *, median(abs(value - expected)) OVER (PARTITION BY metric, dayofweek(date)) AS difference FROM expected
)
SELECT date, metric, value, expected
FROM usual
WHERE abs(value - expected) > 5 * difference
