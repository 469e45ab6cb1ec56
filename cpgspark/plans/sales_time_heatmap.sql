-- Orders and net by channel, weekday (1 = Monday) and hour.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled')
SELECT s.channel, CAST(isodow(l.order_ts) AS INTEGER) AS weekday, CAST(hour(l.order_ts) AS INTEGER) AS hour,
       count(DISTINCT l.order_no) AS orders, CAST(sum(l.line_amount) AS DECIMAL(38,2)) AS net
FROM clean l LEFT JOIN stores s ON s.store_id = l.store_id
GROUP BY 1, 2, 3
