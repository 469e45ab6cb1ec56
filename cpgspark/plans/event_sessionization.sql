-- Device sessions split at gaps over 30 minutes.
WITH u AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_events) WHERE rn = 1),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new
      FROM u WINDOW w AS (PARTITION BY device_id ORDER BY event_ts, event_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY device_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT device_id, min(event_ts) AS start, max(event_ts) AS "end", count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases, min(member_id) AS member_id
FROM s GROUP BY device_id, sid
