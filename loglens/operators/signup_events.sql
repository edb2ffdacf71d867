-- Rows whose event_name is exactly 'sign_up', of any type.
SELECT type, session_id, event_name, event_time, page, country, region, city, user_id
FROM log_records WHERE event_name = 'sign_up'
