-- Marker-less logs plus a session_start copy of each session's first row and a
-- session_end copy of its last (sessions: same user_id and session_id, non-null time).
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id, session_id ORDER BY
      event_time ASC NULLS FIRST, type ASC NULLS FIRST, session_id ASC NULLS FIRST, event_name ASC NULLS FIRST,
      page ASC NULLS FIRST, country ASC NULLS FIRST, region ASC NULLS FIRST, city ASC NULLS FIRST,
      user_id ASC NULLS FIRST) AS first_rank,
    row_number() OVER (PARTITION BY user_id, session_id ORDER BY
      event_time DESC NULLS LAST, type DESC NULLS LAST, session_id DESC NULLS LAST, event_name DESC NULLS LAST,
      page DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST, city DESC NULLS LAST,
      user_id DESC NULLS LAST) AS last_rank
  FROM app_events WHERE event_time IS NOT NULL
)
SELECT type, session_id, event_name, event_time, page, country, region, city, user_id FROM app_events
UNION ALL
SELECT 'session_start', session_id, event_name, event_time, page, country, region, city, user_id
FROM ranked WHERE first_rank = 1
UNION ALL
SELECT 'session_end', session_id, event_name, event_time, page, country, region, city, user_id
FROM ranked WHERE last_rank = 1
