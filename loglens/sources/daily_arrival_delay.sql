-- Delay between event and publish time per event day, over distinct accepted messages.
WITH delays AS (
  SELECT DISTINCT message_id, publish_time,
         CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS DATE) AS date,
         CAST(DATE '1970-01-01' + CAST(floor(epoch_us(publish_time) / 86400000000) AS INTEGER) AS DATE) AS publish_date,
         CAST(floor((epoch_us(publish_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay
  FROM accepted_messages
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY delay) AS rank, count(*) OVER (PARTITION BY date) AS size
  FROM delays
)
SELECT date, count(*) AS messages, count(*) FILTER (publish_date > date) AS late_messages,
       min(delay) FILTER (100 * rank >= 99 * size) AS p99_delay_seconds, max(publish_time) AS last_publish_time
FROM ranked GROUP BY date
