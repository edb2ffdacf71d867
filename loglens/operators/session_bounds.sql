-- Earliest start and latest end marker per (UTC day, user, session).
WITH markers AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date,
         user_id, session_id, type, event_time
  FROM log_records WHERE type IN ('session_start', 'session_end') AND event_time IS NOT NULL
)
SELECT date, user_id, session_id,
       min(CASE WHEN type = 'session_start' THEN event_time END) AS start_time,
       max(CASE WHEN type = 'session_end' THEN event_time END) AS end_time
FROM markers GROUP BY date, user_id, session_id
