-- Gaps between selling days of a store and product that chance hardly explains.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
),
d AS (SELECT store_id, product_id, CAST(order_ts AS DATE) AS day, sum(qty) AS qty
      FROM latest WHERE status = 'paid' GROUP BY ALL HAVING sum(qty) > 0),
p AS (SELECT store_id, product_id, count(*) AS selling, sum(qty) AS units, max(day) - min(day) + 1 AS span FROM d GROUP BY ALL),
g AS (SELECT d.store_id, d.product_id, day, min(day) OVER (PARTITION BY d.store_id, d.product_id ORDER BY day
                                                            ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS nxt FROM d),
r AS (SELECT g.*, nxt - day - 1 AS days, selling, units, span
      FROM g JOIN p ON p.store_id IS NOT DISTINCT FROM g.store_id AND p.product_id IS NOT DISTINCT FROM g.product_id),
c AS (SELECT *, round(pow(1 - selling / span, days), 6) AS chance FROM r WHERE days > 0)
SELECT store_id, product_id, day + 1 AS gap_start, nxt - 1 AS gap_end, CAST(days AS INTEGER) AS days, chance,
       CAST(days * units AS DOUBLE) / span AS lost_units
FROM c WHERE chance < 0.01
