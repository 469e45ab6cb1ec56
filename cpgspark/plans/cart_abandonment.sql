-- Carts not followed by a purchase of the product within 24 hours, per day.
WITH u AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_events) WHERE rn = 1),
e AS (SELECT * FROM u WHERE member_id IS NOT NULL AND product_id IS NOT NULL),
c AS (SELECT c.event_id, c.member_id, CAST(c.event_ts AS DATE) AS date,
             NOT EXISTS (SELECT 1 FROM e p WHERE p.event_type = 'purchase' AND p.member_id = c.member_id
                         AND p.product_id = c.product_id AND p.event_ts >= c.event_ts
                         AND p.event_ts <= c.event_ts + INTERVAL 24 HOUR) AS ab
      FROM e c WHERE c.event_type = 'add_to_cart')
SELECT date, count(*) AS carts, count(*) FILTER (WHERE ab) AS abandoned,
       count(DISTINCT member_id) FILTER (WHERE ab) AS members
FROM c GROUP BY 1
