-- Members reaching view, add to cart and purchase in order within 48 hours.
WITH u AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_events) WHERE rn = 1),
e AS (SELECT member_id, event_type, event_ts FROM u WHERE member_id IS NOT NULL),
s1 AS (SELECT member_id, min(event_ts) AS t1 FROM e WHERE event_type = 'view_item' GROUP BY 1),
s2 AS (SELECT s1.member_id, s1.t1, min(e.event_ts) AS t2 FROM s1 JOIN e ON e.member_id = s1.member_id
       WHERE e.event_type = 'add_to_cart' AND e.event_ts > s1.t1 AND e.event_ts <= s1.t1 + INTERVAL 48 HOUR GROUP BY 1, 2),
s3 AS (SELECT s2.member_id FROM s2 JOIN e ON e.member_id = s2.member_id
       WHERE e.event_type = 'purchase' AND e.event_ts > s2.t2 AND e.event_ts <= s2.t1 + INTERVAL 48 HOUR GROUP BY 1)
SELECT 1 AS step_no, 'view_item' AS step, (SELECT count(*) FROM s1) AS members
UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'purchase', (SELECT count(*) FROM s3)
