-- Session start and end marker rows with their UTC day.
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date,
       user_id, type, session_id, event_time AS session_time
FROM log_records WHERE type IN ('session_start', 'session_end')
