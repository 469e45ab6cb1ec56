-- Deliveries, late deliveries and largest delay per day and platform.
SELECT CAST(event_ts AS DATE) AS date, platform, count(*) AS deliveries,
       count(*) FILTER (WHERE date_diff('microsecond', event_ts, received_at) > 3600000000) AS late,
       CAST(floor(max(date_diff('microsecond', event_ts, received_at)) / 1000000) AS BIGINT) AS max_delay_s
FROM app_events GROUP BY 1, 2
