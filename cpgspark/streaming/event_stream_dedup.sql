-- Each app event once: its earliest delivery.
SELECT event_id, device_id, member_id, session_id, event_ts, received_at, event_type, product_id, props
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_events)
WHERE rn = 1
