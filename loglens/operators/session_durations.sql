-- Latest end minus earliest start, whole seconds toward zero, per (UTC day, user, session).
WITH markers AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date,
         user_id, session_id, type, epoch_us(event_time) AS us
  FROM log_records WHERE type IN ('session_start', 'session_end') AND event_time IS NOT NULL
)
SELECT date, user_id, session_id,
       CAST(trunc((max(CASE WHEN type = 'session_end' THEN us END)
                 - min(CASE WHEN type = 'session_start' THEN us END)) / 1000000) AS BIGINT)
         AS session_duration_seconds
FROM markers GROUP BY date, user_id, session_id
