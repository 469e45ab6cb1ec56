-- Overlap of the 2024 member buyers of Lumora and Qingmu.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, line_no
                                 ORDER BY loaded_at DESC, qty DESC, status ASC,
                                          product_id ASC NULLS LAST, store_id ASC NULLS LAST, member_id ASC NULLS LAST, order_ts ASC NULLS LAST, sku ASC NULLS LAST, unit_price ASC NULLS LAST, discount_amt ASC NULLS LAST, line_amount ASC NULLS LAST, currency ASC NULLS LAST, pay_method ASC NULLS LAST, source_file ASC NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1
), clean AS (SELECT * FROM latest WHERE status <> 'cancelled'),
mp AS (SELECT * FROM clean WHERE status = 'paid' AND member_id IS NOT NULL),
a AS (SELECT DISTINCT l.member_id FROM mp l JOIN product_master p ON p.product_id = l.product_id
      WHERE p.brand = 'Lumora' AND year(l.order_ts) = 2024),
b AS (SELECT DISTINCT l.member_id FROM mp l JOIN product_master p ON p.product_id = l.product_id
      WHERE p.brand = 'Qingmu' AND year(l.order_ts) = 2024)
SELECT (SELECT count(*) FROM a JOIN b USING (member_id)) AS both,
       (SELECT count(*) FROM a ANTI JOIN b USING (member_id)) AS a_only,
       (SELECT count(*) FROM b ANTI JOIN a USING (member_id)) AS b_only,
       (SELECT count(*) FROM (SELECT * FROM a UNION SELECT * FROM b)) AS either
