-- Each log record as a compact JSON message with all nine keys, nulls kept.
SELECT to_json(struct_pack(
  type := type, session_id := session_id, event_name := event_name,
  event_time := CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT),
  page := page, country := country, region := region, city := city, user_id := user_id)) AS payload
FROM log_records
