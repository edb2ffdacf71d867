-- Sessions of a user that lie more than 30 minutes apart.
WITH steps AS (
  SELECT DISTINCT * FROM app_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), marked AS (
  SELECT user_id, event_time,
    coalesce(event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > INTERVAL 30 MINUTE, true) AS begins
  FROM steps
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS number FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM numbered
GROUP BY user_id, number
