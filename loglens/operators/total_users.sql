-- Distinct non-null users over all rows of the log table.
SELECT count(DISTINCT user_id) AS total_users FROM log_records
