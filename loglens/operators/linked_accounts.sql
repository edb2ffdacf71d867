-- The least user id reachable through shared sessions.
WITH RECURSIVE seen AS (
  SELECT DISTINCT user_id, session_id FROM log_records WHERE user_id IS NOT NULL
), links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM seen AS a JOIN seen AS b USING (session_id) WHERE a.user_id <> b.user_id
), reached AS (
  SELECT DISTINCT user_id, user_id AS other FROM seen
  UNION
  SELECT r.user_id, l.b FROM reached AS r JOIN links AS l ON l.a = r.other
)
SELECT user_id, min(other) AS account_id FROM reached GROUP BY user_id
