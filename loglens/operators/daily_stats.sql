-- Per-day report joined by date: mean session length, active users, new users.
WITH logs AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date
  FROM log_records WHERE event_time IS NOT NULL
), active AS (
  SELECT date, count(DISTINCT user_id) AS active_user_count FROM logs GROUP BY date
), signups AS (
  SELECT date, count(DISTINCT user_id) AS new_user_count FROM logs WHERE event_name = 'sign_up' GROUP BY date
), sessions AS (
  SELECT date,
         trunc((max(CASE WHEN type = 'session_end' THEN epoch_us(event_time) END)
              - min(CASE WHEN type = 'session_start' THEN epoch_us(event_time) END)) / 1000000) AS d
  FROM logs WHERE type IN ('session_start', 'session_end') GROUP BY date, user_id, session_id
), means AS (
  SELECT date, CAST(floor(sum(coalesce(d, 0)) / count(*)) AS BIGINT) AS avg_session FROM sessions GROUP BY date
)
SELECT a.date,
       coalesce(m.avg_session, 0) AS average_session_duration,
       a.active_user_count,
       coalesce(s.new_user_count, 0) AS new_user_count
FROM active a LEFT JOIN means m USING (date) LEFT JOIN signups s USING (date)
ORDER BY a.date DESC
