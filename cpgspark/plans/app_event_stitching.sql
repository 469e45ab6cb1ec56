-- Every app event once, with the only member seen in its visit.
WITH u AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_events) WHERE rn = 1),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new
      FROM u WINDOW w AS (PARTITION BY device_id ORDER BY event_ts, event_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY device_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g),
m AS (SELECT device_id, sid, min(member_id) AS sole FROM s GROUP BY ALL HAVING count(DISTINCT member_id) = 1)
SELECT event_id, s.device_id, event_ts, event_type, product_id, coalesce(member_id, sole) AS member_id,
       CASE WHEN member_id IS NOT NULL THEN 'logged_in' WHEN sole IS NOT NULL THEN 'stitched' ELSE 'anonymous' END AS member_source
FROM s LEFT JOIN m ON m.device_id IS NOT DISTINCT FROM s.device_id AND m.sid = s.sid
