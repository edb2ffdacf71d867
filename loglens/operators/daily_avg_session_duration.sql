-- Floor of the mean session duration per UTC day, null durations as 0.
WITH markers AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date,
         user_id, session_id, type, epoch_us(event_time) AS us
  FROM log_records WHERE type IN ('session_start', 'session_end') AND event_time IS NOT NULL
), sessions AS (
  SELECT date,
         trunc((max(CASE WHEN type = 'session_end' THEN us END)
              - min(CASE WHEN type = 'session_start' THEN us END)) / 1000000) AS d
  FROM markers GROUP BY date, user_id, session_id
)
SELECT date, CAST(floor(sum(coalesce(d, 0)) / count(*)) AS BIGINT) AS avg_session
FROM sessions GROUP BY date ORDER BY date DESC
