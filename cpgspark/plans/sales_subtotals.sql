-- Net and quantity with region > channel > category rollup subtotals.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled')
SELECT CAST(3 - grouping(s.region) - grouping(s.channel) - grouping(p.category) AS INTEGER) AS level,
       s.region, s.channel, p.category,
       CAST(sum(l.line_amount) AS DECIMAL(38,2)) AS net, CAST(sum(l.qty) AS BIGINT) AS qty
FROM clean l
LEFT JOIN stores s ON s.store_id = l.store_id
LEFT JOIN product_master p ON p.product_id = l.product_id
GROUP BY ROLLUP (s.region, s.channel, p.category)
