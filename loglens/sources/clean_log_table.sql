-- Log records in one spelling, without repeats and without rows that can't be counted.
WITH trimmed AS (
  SELECT lower(nullif(trim(type), '')) AS type, lower(nullif(trim(session_id), '')) AS session_id,
    replace(lower(nullif(trim(event_name), '')), '-', '_') AS event_name, event_time, nullif(trim(page), '') AS page,
    upper(nullif(trim(country), '')) AS country, nullif(trim(region), '') AS region, nullif(trim(city), '') AS city,
    lower(nullif(trim(user_id), '')) AS user_id
  FROM log_records
)
SELECT DISTINCT replace(type, '-', '_') AS type, session_id,
  CASE WHEN event_name = 'signup' THEN 'sign_up' ELSE event_name END AS event_name,
  event_time, page, country, region, city, user_id, CAST(event_time AS DATE) AS date
FROM trimmed
WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND replace(type, '-', '_') IN ('event', 'session_start', 'session_end')
