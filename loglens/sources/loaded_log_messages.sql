-- Accepted messages as log-table rows with their UTC day.
WITH decoded AS (
  SELECT message_id, publish_time, payload,
    CASE
      WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'malformed_json'
      WHEN json_type(payload, '$.event_time') IS NULL OR json_type(payload, '$.event_time') = 'NULL'
        THEN 'missing_event_time'
      WHEN json_type(payload, '$.event_time') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_field_type'
      WHEN CAST(json_extract_string(payload, '$.event_time') AS HUGEINT) NOT BETWEEN 0 AND 253402300799
        THEN 'event_time_out_of_range'
    END AS reason
  FROM log_messages
), accepted AS (
  SELECT message_id, publish_time,
    json_extract_string(payload, '$.type') AS type,
    json_extract_string(payload, '$.session_id') AS session_id,
    json_extract_string(payload, '$.event_name') AS event_name,
    to_timestamp(CAST(json_extract_string(payload, '$.event_time') AS BIGINT)) AS event_time,
    json_extract_string(payload, '$.page') AS page,
    json_extract_string(payload, '$.country') AS country,
    json_extract_string(payload, '$.region') AS region,
    json_extract_string(payload, '$.city') AS city,
    json_extract_string(payload, '$.user_id') AS user_id
  FROM decoded WHERE reason IS NULL
)
SELECT type, session_id, event_name, event_time, page, country, region, city, user_id,
  CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date
FROM accepted
