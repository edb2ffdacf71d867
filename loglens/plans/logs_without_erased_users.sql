-- Log rows with their UTC day, without those of one user.
SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date
FROM log_records
WHERE user_id IS NULL OR lower(trim(user_id)) <> '7d3f9a2e-41c8-4b6a-9e05-c2a18f64b3d0'
