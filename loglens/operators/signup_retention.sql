-- Users of each sign-up day who are active again a number of days later.
WITH logs AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date
  FROM log_records WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), signups AS (
  SELECT DISTINCT date AS signup_date, user_id FROM logs WHERE event_name = 'sign_up'
), sizes AS (
  SELECT signup_date, count(*) AS new_users FROM signups GROUP BY signup_date
)
SELECT signup_date, CAST(date - signup_date AS INTEGER) AS days_after, any_value(new_users) AS new_users,
       count(DISTINCT user_id) AS active_users
FROM signups JOIN sizes USING (signup_date) JOIN logs USING (user_id)
WHERE date >= signup_date GROUP BY signup_date, date
