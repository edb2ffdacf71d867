-- The last step of each session before each purchase.
WITH steps AS (
  SELECT DISTINCT user_id, session_id, event_time, event_name, page
  FROM log_records
  WHERE type = 'event' AND event_time IS NOT NULL
), purchases AS (
  SELECT DISTINCT user_id, session_id, event_time AS purchase_time FROM steps WHERE event_name = 'purchase'
), ranked AS (
  SELECT p.*, s.event_time, s.event_name, s.page,
    row_number() OVER (
      PARTITION BY p.user_id, p.session_id, p.purchase_time
      ORDER BY s.event_time DESC NULLS LAST, s.event_name NULLS LAST, s.page NULLS LAST
    ) AS n
  FROM purchases AS p
  LEFT JOIN steps AS s
    ON s.user_id IS NOT DISTINCT FROM p.user_id AND s.session_id IS NOT DISTINCT FROM p.session_id AND s.event_time < p.purchase_time
)
SELECT user_id, session_id, purchase_time, event_time AS source_time, event_name AS source_event, page AS source_page
FROM ranked
WHERE n = 1
