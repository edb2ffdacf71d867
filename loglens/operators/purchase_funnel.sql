-- Sessions per day that viewed, then filled the cart, then bought.
WITH logs AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date
  FROM log_records WHERE event_time IS NOT NULL AND type = 'event'
), views AS (
  SELECT *, min(event_time) FILTER (event_name = 'view') OVER (PARTITION BY date, user_id, session_id) AS first_view
  FROM logs
), adds AS (
  SELECT *, min(event_time) FILTER (event_name = 'add_to_cart' AND event_time >= first_view)
              OVER (PARTITION BY date, user_id, session_id) AS first_add
  FROM views
), sessions AS (
  SELECT date, bool_or(first_view IS NOT NULL) AS viewed, bool_or(first_add IS NOT NULL) AS added,
         bool_or(coalesce(event_name = 'purchase' AND event_time >= first_add, false)) AS bought
  FROM adds GROUP BY date, user_id, session_id
)
SELECT date, count(*) AS sessions, count(*) FILTER (viewed) AS viewed, count(*) FILTER (added) AS added_to_cart,
       count(*) FILTER (bought) AS purchased
FROM sessions GROUP BY date
