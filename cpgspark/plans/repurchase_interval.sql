-- Repeat share and days between purchase days per brand.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
mp AS (SELECT * FROM clean WHERE status = 'paid' AND member_id IS NOT NULL),
d AS (SELECT DISTINCT p.brand, l.member_id, CAST(l.order_ts AS DATE) AS day
      FROM mp l LEFT JOIN product_master p ON p.product_id = l.product_id),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY brand, member_id ORDER BY day) AS gap FROM d),
b AS (SELECT brand, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_share
      FROM (SELECT brand, member_id, count(*) AS n FROM d GROUP BY 1, 2) GROUP BY 1),
s AS (SELECT brand, avg(gap) AS mean_days, median(gap) AS median_days FROM g WHERE gap IS NOT NULL GROUP BY 1)
SELECT b.brand, b.buyers, b.repeat_share, CAST(s.mean_days AS DOUBLE) AS mean_days, CAST(s.median_days AS DOUBLE) AS median_days
FROM b LEFT JOIN s ON s.brand IS NOT DISTINCT FROM b.brand
