-- Month-on-month and year-on-year growth of net per region and brand.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
m AS (
  SELECT s.region, p.brand, CAST(date_trunc('month', l.order_ts) AS DATE) AS month,
         CAST(sum(l.line_amount) AS DECIMAL(38,2)) AS net
  FROM clean l
  LEFT JOIN stores s ON s.store_id = l.store_id
  LEFT JOIN product_master p ON p.product_id = l.product_id
  GROUP BY 1, 2, 3)
SELECT m.region, m.brand, m.month, m.net,
       CASE WHEN a.net <> 0 THEN CAST(m.net - a.net AS DOUBLE) / abs(CAST(a.net AS DOUBLE)) END AS mom,
       CASE WHEN b.net <> 0 THEN CAST(m.net - b.net AS DOUBLE) / abs(CAST(b.net AS DOUBLE)) END AS yoy
FROM m
LEFT JOIN m a ON a.region IS NOT DISTINCT FROM m.region AND a.brand IS NOT DISTINCT FROM m.brand
             AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN m b ON b.region IS NOT DISTINCT FROM m.region AND b.brand IS NOT DISTINCT FROM m.brand
             AND b.month = m.month - INTERVAL 12 MONTH
