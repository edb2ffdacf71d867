-- Sessions without an end up to 4 hours after their earliest start.
SELECT user_id, session_id, min(event_time) FILTER (type = 'session_start') AS start_time
FROM log_records
WHERE type IN ('session_start', 'session_end') AND event_time IS NOT NULL
GROUP BY user_id, session_id
HAVING start_time IS NOT NULL
  AND coalesce(min(event_time) FILTER (type = 'session_end') > start_time + INTERVAL 4 HOURS, true)
